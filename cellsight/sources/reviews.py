"""Review lines: one dictionary literal ``{'key': 'text', ...}`` per line.

A line is well formed when it is a brace-enclosed, comma-separated list of
``'key': 'text'`` pairs in single quotes. Each pair is replaced by a mark, and what is
left must be the marks between braces; no expression repeats a group, so a line may
hold any number of pairs. No line is ever evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.sources.tables import read_table

_PAIR = r"'([^']*)'\s*:\s*'([^']*)'"
_MARK = "\ue000"  # private character that stands for a pair
REVIEW_KEYS = ["file_name", "line_no", "review_key"]


def well_formed(line: Column) -> Column:
    """Whether the whole line is a list of at least one pair between braces."""
    rest = F.regexp_replace(F.regexp_replace(line, _PAIR, _MARK), r"\s+", "")
    pairs = F.regexp_count(line, F.lit(_PAIR))
    return (pairs > 0) & (rest == F.concat(F.lit("{"), F.repeat(F.lit(_MARK + ","), pairs - 1), F.lit(_MARK + "}")))


def classify_review_lines(lines: DataFrame) -> DataFrame:
    """Attach ``reason`` (null for well-formed lines)."""
    reason = (F.when(F.col("line").isNull() | (F.trim(F.col("line")) == ""), F.lit("empty line"))
              .when(~well_formed(F.col("line")), F.lit("not a dictionary literal")))
    return lines.select("*", reason.alias("reason"))


def reviews_of(classified: DataFrame) -> DataFrame:
    """One row per pair of a well-formed line whose text is not empty."""
    ok = classified.filter(F.col("reason").isNull())
    pairs = F.arrays_zip(F.regexp_extract_all(F.col("line"), F.lit(_PAIR), 1).alias("k"),
                         F.regexp_extract_all(F.col("line"), F.lit(_PAIR), 2).alias("t"))
    return (ok.select("file_name", "line_no", F.explode(pairs).alias("_p"))
            .select("file_name", "line_no", F.col("_p.k").alias("review_key"), F.col("_p.t").alias("text"))
            .filter(F.col("text") != ""))


def review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with non-empty text, one row per key of each well-formed line."""
    return reviews_of(classify_review_lines(read_table(spark, data_dir, "review_lines")))


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and malformed lines with file, line number and reason."""
    classified = classify_review_lines(read_table(spark, data_dir, "review_lines"))
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


# Reference SQL (DuckDB): validate whole lines, then pull out the quoted pairs.
_PAIR_SQL = r"'([^']*)'\s*:\s*'([^']*)'"
REVIEW_SCAN_SQL = rf"""
select file_name, line_no, review_key, text from (
  select file_name, line_no,
         unnest(regexp_extract_all(line, '{_PAIR_SQL.replace("'", "''")}', 1)) as review_key,
         unnest(regexp_extract_all(line, '{_PAIR_SQL.replace("'", "''")}', 2)) as text
  from review_lines
  where regexp_full_match(line, '\s*\{{\s*{_PAIR_SQL.replace("'", "''")}(\s*,\s*{_PAIR_SQL.replace("'", "''")})*\s*\}}\s*')
) where text <> ''"""
