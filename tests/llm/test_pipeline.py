"""The corpus pipeline on documents made up for the test: what goes, what stays, odd rows."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, kept string"


def documents() -> list[tuple]:
    draw = random.Random(2)
    words = {"aa": ["ba", "bo", "bi", "lam", "lom"], "zz": ["kst", "krr", "ktt", "strk", "rtsk"]}
    prose = lambda lang: " ".join(draw.choice(words[lang]) + draw.choice(words[lang]) for _ in range(120))
    rows = [(i, prose("az"[i % 2] * 2), "az"[i % 2] * 2, f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, rows[0][1], "aa", "s0") for i in range(5)]          # copies of document 0
    rows += [(300, None, "aa", "s0"), (301, "", None, None), (302, "too short", "aa", "s1"), (303, prose("aa"), None, None)]
    return [(*r, "clash") for r in rows]


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline(spark, scratch, labelled):
    rows = documents() if labelled else [(i, t, None, s, k) for i, t, _, s, k in documents()]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    out = corpus_pipeline.run(spark, scratch)
    ids = {r["doc_id"] for r in out.collect()}
    assert not ids & {300, 301, 302} and len(ids & {0, 200, 201, 202, 203, 204}) <= 1
    # the mix takes less of some sources and repeats others
    assert len(ids) > 60 and out.filter("n_ids != size(ids) or n_ids = 0").count() == 0


def test_stages_keep_the_columns_and_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame(documents(), DOCS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
        assert stage(spark, docs.limit(0), scratch).count() == 0, name
