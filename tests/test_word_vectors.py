import numpy as np
from pyspark.sql import functions as F

from cellsight.operators.word_vectors import near_pairs, word_vectors

TEXTS = [["the", "cat", "sat", "here"], ["the", "dog", "sat", "here"], ["a", "red", "bus", "left"],
         ["a", "blue", "bus", "left"], ["alone"], ["rare", "word"], [], None]


def test_pairs_are_weighed_by_distance_and_do_not_multiply_with_the_texts(spark):
    texts = spark.createDataFrame([(["x", "y", "x", "z"],), (["x"],), ([],), (None,)], "tokens array<string>")
    once = {(r["a"], r["b"]): r["n"] for r in near_pairs(texts, 2).collect()}
    assert once == {("x", "y"): 4, ("x", "x"): 1, ("x", "z"): 2, ("y", "z"): 1}
    many = {(r["a"], r["b"]): r["n"] for r in near_pairs(texts.crossJoin(spark.range(50)), 2).collect()}
    assert many == {pair: 50 * n for pair, n in once.items()}


def test_pairs_do_not_depend_on_how_many_words_are_counted_at_once(spark):
    texts = spark.createDataFrame([(list("abcabdxyé"),), (["b"],), (None,), (list("ba"),)], "tokens array<string>").coalesce(1)
    whole = sorted(map(tuple, near_pairs(texts, 3).collect()))
    assert ("a", "b", 3 + 2 + 3 + 3) in whole and ("b", "b", 1) in whole and not any({"b", "é"} == {a, b} for a, b, _ in whole)
    assert all(sorted(map(tuple, near_pairs(texts, 3, words_at_once=n).collect())) == whole for n in (1, 4))


def test_words_of_the_same_contexts_get_alike_vectors(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "tokens array<string>")
    repeated = texts.crossJoin(spark.range(4)).select("tokens")
    rows = word_vectors(repeated.filter(~F.coalesce(F.array_contains("tokens", "rare"), F.lit(False))).union(texts), 10).collect()
    vectors = {r["word"]: np.array(r["vector"]) for r in rows}
    assert set(vectors) == {w for t in TEXTS if t for w in t} - {"rare", "word"}
    assert all(len(v) == 10 and np.isfinite(v).all() and v.any() for v in vectors.values())

    def alike(a, b):
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])

    assert min(alike("cat", "dog"), alike("red", "blue")) > max(0.9, alike("cat", "red"))


def test_without_pairs_every_word_still_has_a_vector(spark):
    texts = spark.createDataFrame([(["one"],)] * 3, "tokens array<string>")
    [row] = word_vectors(texts, 10).collect()
    assert row["word"] == "one" and len(row["vector"]) == 10
