"""Review parsing and text expressions on hand-made lines (all review texts here are made up)."""

import pytest
from pyspark.sql import functions as F

from cellsight.functions.text import clean_text, fixed_length_tail, keyword_grade, tokenize
from cellsight.sources.reviews import classify_review_lines, reviews_of


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t")).alias("o")).first()["o"]


def test_clean_text(spark):
    assert _one(spark, clean_text, "房间，不错（1）！👏的") == "房间不错"
    noisy = "a,b(c)?\u00a0d\n1e了f\ufffcg？h 2"
    once = _one(spark, clean_text, noisy)
    assert once == "abcdefg？h 2"
    assert _one(spark, clean_text, once) == once


def test_tokenize(spark):
    assert _one(spark, lambda c: tokenize(clean_text(c)), "房间很好 ok") == ["房间", "间很", "很好", "ok"]
    assert _one(spark, tokenize, "好。WiFi3快") == ["好", "wifi3", "快"]
    assert _one(spark, tokenize, "!!! ...") == []
    assert _one(spark, tokenize, None) == []


def test_keyword_grades(spark):
    texts = {"房间干净": 3, "很差": 0, "非常好": 4, "一般": 2, "但是还行": 1, "干净但是差": 0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["g"] for r in df.select("t", keyword_grade(F.col("t")).alias("g")).collect()}
    assert got == texts


def test_review_lines(spark):
    lines = [("f", 1, "{'a': 'x, y', 'b': ''}"),
             ("f", 2, ""),
             ("f", 3, "{'c': 'cut off"),
             ("f", 4, "{'d': '', 'e': ''}"),
             ("f", 5, "{'g': 'one', 'h': 'two'}"),
             ("f", 6, "__import__('os')"),
             ("f", 7, "{'i': 'line\nbreak'}")]
    classified = classify_review_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    rows = sorted(tuple(r) for r in reviews_of(classified).collect())
    assert rows == [("f", 1, "a", "x, y"), ("f", 5, "g", "one"), ("f", 5, "h", "two"), ("f", 7, "i", "line\nbreak")]
    quarantined = sorted(r["line_no"] for r in classified.filter("reason is not null").collect())
    assert quarantined == [2, 3, 6]


def test_fixed_length_tail(spark):
    df = spark.createDataFrame([([1],), ([1, 2, 3, 4],), ([],)], "t array<int>")
    got = [r["o"] for r in df.select(fixed_length_tail(F.col("t"), 3).alias("o")).collect()]
    assert got == [[0, 0, 1], [2, 3, 4], [0, 0, 0]]


def test_vector_slice_lengths(spark):
    df = spark.createDataFrame([([float(i) for i in range(n)],) for n in (14, 15, 20)], "f array<double>")
    got = [r["s"] for r in df.filter(F.size("f") >= 15).select(F.slice("f", 11, 8).alias("s")).collect()]
    assert [len(s) for s in got] == [5, 8] and got[0][0] == 10.0


def test_a_review_line_may_hold_many_pairs(spark):
    from cellsight.sources.reviews import classify_review_lines, reviews_of
    # made up for the test
    line = "{" + ", ".join(f"'k{i}': 'good {i}'" for i in range(20_000)) + "}"
    rows = spark.createDataFrame([("f", 1, line), ("f", 2, line[:-1]), ("f", 3, "{}")],
                                 "file_name string, line_no int, line string")
    assert reviews_of(classify_review_lines(rows)).count() == 20_000
