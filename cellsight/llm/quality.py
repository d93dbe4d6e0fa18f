"""Quality rules whose cutoffs keep good documents, with a stated risk.

Fixed base rules reject very short texts and texts that mostly repeat themselves. On
top, each measure below has one cutoff per text length band. A cutoff is only used
if labelled good documents prove, by an exact binomial bound, that it rejects at most
a given share of them; the error probability is divided among all measures and bands
tested. Within one, cutoffs are tried from the mildest on until one fails, which
needs no further correction. Where too few labels exist to prove anything, no cutoff
is set and the base rules alone decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.stage import staged

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]+"
SHARES = (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02, 0.01)
# Measure of a text (larger is worse) and its cutoffs, mildest first.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", SHARES),
    "capital_share": ("n_capitals / word_chars", SHARES),
    "repeat_share": ("n_repeat_words / n_words", SHARES),
    "dup_line_share": ("n_dup_lines / n_lines", SHARES),
    "mean_word_length": ("word_chars / n_words", (40.0, 30.0, 25.0, 20.0, 18.0, 16.0, 14.0, 12.0, 11.0, 10.0)),
}
BANDS = (200, 1000)  # texts below 200 words, below 1000, and longer ones
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def once(value: Column, use) -> Column:
    """``use`` of a value that is computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_windows(hashes: Column) -> Column:
    """Words covered by 3-word windows that occur more than once; ``hashes`` has one hash per window.

    A 64-bit mask of the repeated hashes first drops most other windows, so that few
    have to be sorted with their places.
    """
    again = once(F.sort_array(hashes), lambda s: F.filter(s, lambda h, i: h == F.get(s, i - 1)))
    mask = F.aggregate(again, F.lit(0).cast("long"), lambda m, h: m.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))
    places = once(mask, lambda m: F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.getbit(
        m, F.pmod(F.get(hashes, i), F.lit(64)).cast("int")) == 1))
    by_hash = F.sort_array(F.transform(places, lambda i: F.struct(F.get(hashes, i).alias("h"), i.alias("i"))))
    repeated = once(by_hash, lambda s: F.filter(s, lambda x, i: (
        (i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return once(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))


def _words(text: Column) -> Column:
    """Words between ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _word_stats(words: Column) -> Column:
    n = F.size(words)
    hashes = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    covered = once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _repeated_windows(h)).otherwise(0))
    return F.struct(n.cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    F.when(n < 4, 0).otherwise(covered).cast("long").alias("n_repeat_words"))


def _line_stats(lines: Column) -> Column:
    return F.struct(F.size(lines).cast("long").alias("n_lines"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))


def with_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of STATS over each whole text; a null text counts as empty.

    Each text's counts come from one generated row, so later filters on them do not
    compute them again.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(given, "\n"), lambda x: x.rlike(WORD))
    counts = F.struct(
        once(_words(given), _word_stats).alias("w"),
        once(lines, _line_stats).alias("l"),
        F.length(F.regexp_replace(given, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(given, r"[^A-Z]+", "")).cast("long").alias("n_capitals"))
    rows = docs.drop(*STATS)
    return rows.select("*", F.explode(F.array(counts)).alias("_counts")).select(
        *rows.columns, *[F.col(c).alias(c.rpartition(".")[2]) for c in (
            "_counts.w.n_words", "_counts.w.word_chars", "_counts.n_symbols", "_counts.l.n_dup_lines",
            "_counts.w.n_repeat_words", "_counts.l.n_lines", "_counts.n_capitals")])


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def length_band() -> Column:
    return F.when(F.col("n_words") < BANDS[0], 0).when(F.col("n_words") < BANDS[1], 1).otherwise(2)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` draws.

    Terms are added from the likeliest outwards, until they no longer change the sum.
    """
    def log(i: int) -> float:
        return (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                + i * math.log(p) + (n - i) * math.log1p(-p))

    likeliest = min(k, int((n + 1) * p))
    top, total = log(likeliest), 0.0
    for outwards in (range(likeliest, -1, -1), range(likeliest + 1, k + 1)):
        for i in outwards:
            term = math.exp(log(i) - top)
            if term < 1e-20:
                break
            total += term
    return min(1.0, math.exp(top) * total)


def proven_cutoffs(good: DataFrame, risk: float = 0.02, error: float = 0.1) -> dict[tuple[int, str], float]:
    """Per length band and measure, the strictest cutoff proven to reject few good documents.

    All measures together reject at most ``risk`` of a band's good documents, with
    probability 1 - ``error`` for all bands at once. ``good`` has the columns of STATS.
    """
    counted = good.filter(~base_failed()).groupBy(length_band().alias("band")).agg(
        F.count(F.lit(1)).alias("n"), *[
            F.count_if(F.expr(value) > cut).alias(f"{name}_{i}")
            for name, (value, cuts) in MEASURES.items() for i, cut in enumerate(cuts)]).collect()
    share, level = risk / len(MEASURES), error / (len(MEASURES) * (len(BANDS) + 1))
    found = {}
    for row in counted:
        for name, (_, cuts) in MEASURES.items():
            for i, cut in enumerate(cuts):
                if binomial_tail(row[f"{name}_{i}"], row["n"], share) > level:
                    break
                found[row["band"], name] = cut
    return found


def good_ids(labels: DataFrame, row_id: str) -> DataFrame:
    """Ids of good documents, never joined by a broadcast: their number grows with the documents."""
    return labels.filter("quality = 1").select(row_id).filter(F.col(row_id).isNotNull()).distinct().hint("merge")


def judged(counted: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """Rows with the counts of STATS, with ``base_failed`` and ``kept`` by the base rules and cutoffs."""
    verdict = ~F.col("base_failed")
    for (band, name), cut in sorted(cutoffs.items()):
        verdict = verdict & ~((length_band() == band) & F.coalesce(F.expr(MEASURES[name][0]) > cut, F.lit(False)))
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", verdict)


def with_verdicts(docs: DataFrame, labels: DataFrame, text: str = "text", row_id: str = "doc_id",
                  risk: float = 0.02) -> DataFrame:
    """Every row with the counts of STATS, ``base_failed`` and ``kept``.

    ``labels`` has ``row_id`` and quality (1: good). Cutoffs are fitted on
    all good documents; their counts are joined to the labels, so no text is shuffled.
    Without labels the base rules decide. Null and empty texts fail; repeated rows get
    equal verdicts; an empty table gives an empty result; columns named like the added
    ones are replaced.
    """
    fitted = with_text_stats(docs.select(row_id, text), text).drop(text).join(good_ids(labels, row_id), row_id)
    return judged(with_text_stats(docs.drop("base_failed", "kept"), text), proven_cutoffs(fitted, risk))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it.

    The texts are counted once; cutoffs and verdicts both come from the stored counts.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted, _ = staged(with_text_stats(docs).drop("text"))
    good = good_ids(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    return judged(counted, proven_cutoffs(counted.join(good, "doc_id"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
