"""Personal data: spans against plain patterns, checksums, context words, long and odd texts."""

import hashlib
import random
import re
import time

from cellsight.llm.private import document_private_data, luhn, mod97, private_spans, spans_of

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The certain kinds by one plain pattern each."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((kind, *m.span()))
    return found


def certain(text: str) -> list[tuple[str, int, int]]:
    return [s[:3] for s in spans_of(text) if s[0] in PLAIN]


def test_certain_kinds_equal_plain_patterns_on_random_texts():
    draw = random.Random(5)
    # made-up pieces; the phone and card numbers are examples
    parts = ["@", ".", "a", "b.c", "-", "_", "%", "+", " ", "1", "42", "255", "256", "4111 1111 1111 1111", "(", ")",
             "x@y.z", "é", "10.0.0.1", "+1 (301) 555-0346", "\n", "00000000000000"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert certain(text) == plain_spans(text), text


def test_checksums():
    # example numbers that card and bank standards publish for tests
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("DE89370400440532013000") and not mod97("DE89370400440532013001")


def test_likely_kinds_need_their_checks_or_words():
    # made-up sentences around published example numbers
    kinds = lambda text: [s[0] for s in spans_of(text)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00 THE END") == ["iban"]
    assert kinds("IBAN DE89 3704 0044 0532 0130 01") == []
    assert kinds("call 0301 555 0199 today") == ["local_phone"]
    assert kinds("sizes 0301 555 0199 today") == []
    assert kinds("call on 2024-05-17") == []


def test_context_words_raise_the_score():
    alone, hinted = (spans_of(t)[0][3] for t in ("of 10.1.2.3", "server 10.1.2.3"))
    assert alone < hinted


def test_long_runs_take_linear_time():
    began = time.time()
    for run in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1 " * 500_000, "a@" * 700_000, "1 " * 1_000_000):
        spans_of(run)
    assert time.time() - began < 30


def test_documents_with_odd_rows(spark, tmp_path):
    # made-up addresses and numbers
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.de and 10.0.0.1", "x"), (3, "a@b.de", "x"), (4, "word " * 200_000 + "a@b.de", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r["doc_id"], r["n_email"], r["n_ip"], r["spans"], r["base_sha256"]) for r in
                 document_private_data(spark, str(tmp_path)).collect())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == sorted((i, e, p, s, sha(s)) for i, e, p, s in [
        (1, 0, 0, ""), (2, 0, 0, ""), (3, 1, 1, "email:2:8,ip:13:21"), (3, 1, 0, "email:0:6"), (4, 1, 0, "email:1000000:1000006")])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(private_spans("text")).count() == 0
