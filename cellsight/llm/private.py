"""Personal data in texts: where it stands, of which kind it is and how sure that is.

Regular expressions propose spans. Checksums confirm what has one: Luhn for card numbers,
mod 97 for bank accounts (IBAN). Words shortly before a span then raise its score, and
proposals without a checksum of their own, such as phone numbers without a country code,
only count with such a word.

E-mail addresses, IP addresses, card numbers and international phone numbers are certain
kinds: every span that passes its check is reported, whatever stands around it. Bank accounts
and local phone numbers are likely kinds: they need a score of LEAST_SCORE and may not touch
a certain span.

All patterns take time in proportion to the text, also on very long runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

CERTAIN = ("email", "ip", "card", "phone")
LIKELY = ("iban", "local_phone")
KINDS = CERTAIN + LIKELY

# How sure a confirmed proposal is by itself, and the words that make it surer when one
# stands within CONTEXT characters before it.
PRIOR = {"email": 0.9, "ip": 0.5, "card": 0.6, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
HINTS = {
    "email": "mail|e-mail|contact|contacto|kontakt|courriel|correo",
    "ip": "ip|address|host|server|login|adresse",
    "card": "card|visa|mastercard|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|call|fax|cell|telefon|handy|téléphone|portable|teléfono|móvil",
    "iban": "iban|account|bank|konto|compte|banque|cuenta|banco",
}
HINTS["local_phone"] = HINTS["phone"]
_HINT = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in HINTS.items()}
HINT_GAIN = 0.3
CONTEXT = 40
LEAST_SCORE = 0.5

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# These two also take digits that start no full match, so that no digit is looked at twice.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])(?![0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9]))(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ /.-]{1,2}[0-9]{2,5}){1,4}(?![0-9A-Za-z])")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's check digits fit: letters count as 10 to 35, the first four characters go last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    at = done = 0
    while domain := _DOMAIN.search(text, at):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        at = domain.start() + 1
        if start < domain.start():
            at = done = domain.end()
            yield start, done


def ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        if m[1] and all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield m.span()


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        # a word in capitals may follow a number written in groups
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 14, -1) if m[0][i] == " ")]
        for end in ends:
            if len(account := text[m.start():end].replace(" ", "")) >= 15 and mod97(account):
                yield m.start(), end
                break


def local_phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12)


FINDERS = {"email": emails, "ip": ips, "card": cards, "phone": phones, "iban": ibans, "local_phone": local_phones}


def spans_of(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the text's personal data, in characters, by kind and then place."""
    found: list[tuple[str, int, int, float]] = []
    if not text:
        return found
    taken = bytearray(len(text))
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            near = _HINT[kind].search(text, max(0, start - CONTEXT), start)
            score = min(1.0, PRIOR[kind] + (HINT_GAIN if near else 0.0))
            if kind in LIKELY and (score < LEAST_SCORE or taken.find(1, start, end) >= 0):
                continue
            found.append((kind, start, end, score))
            taken[start:end] = b"\1" * (end - start)
    return found


@F.arrow_udf(SPANS)
def private_spans(texts: pa.Array) -> pa.Array:
    """Column function: the personal data of every whole text; none for a null or empty one."""
    return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in spans_of(t.as_py())] for t in texts], _SPANS)


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(spans: str, *kinds: str) -> Column:
    """The spans of these kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per certain kind, a digest of those spans, and all spans.

    A null text counts as empty. Rows with equal ids stay apart, and other columns are ignored.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", private_spans("text").alias("found"))
    return docs.select(
        "doc_id",
        *[F.size(of_kinds("found", kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(listed(of_kinds("found", *CERTAIN)).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("surest"))
