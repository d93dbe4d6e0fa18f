"""Word vectors from the words that stand near each other.

The texts are read once, to count how often two words stand within a window. What a pass then
works on are the distinct pairs of words, whose number grows more slowly than the texts. A pair
is rated by how much more often it occurs than chance would have it (its pointwise mutual
information, which skip-gram vectors also fit), and Spark's alternating least squares
finds the vectors that explain the ratings. Words used in the same contexts get the same vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.hashing import unit_hash
from cellsight.operators.ranking import global_row_number
from cellsight.session import materialize


def near_pairs(texts: DataFrame, window: int, tokens: str = "tokens", words_at_once: int = 1_000_000) -> DataFrame:
    """(a, b, n), a <= b: words at most ``window`` places apart; neighbours weigh ``window``, the farthest 1.

    A task numbers its words and adds up equal pairs before they are shuffled, ``words_at_once`` places at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["words"]), 0).to_numpy()
            text = np.repeat(np.arange(len(sizes)), sizes)
            found = batch["words"].flatten().dictionary_encode()
            order = pc.sort_indices(found.dictionary)
            names, rank = found.dictionary.take(order), np.empty(len(order), "i8")
            rank[order.to_numpy()] = np.arange(len(order))
            word = rank[found.indices.to_numpy()]
            for start in range(0, len(word), words_at_once):
                keys = []
                for d in range(1, window + 1):
                    end = max(start, min(start + words_at_once, len(word) - d))
                    here, there = slice(start, end), slice(start + d, end + d)
                    x, y = word[here], word[there]
                    pair = np.minimum(x, y) * len(names) + np.maximum(x, y)
                    keys.append((pair * window + d - 1)[text[here] == text[there]])
                key, times = np.unique(np.concatenate(keys), return_counts=True)
                if len(key):
                    pair, first = np.unique(key // window, return_index=True)
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(pair // len(names))), names.take(pa.array(pair % len(names))),
                         pa.array(np.add.reduceat(times * (window - key % window), first))], ["a", "b", "n"])

    pairs = texts.select(F.filter(tokens, lambda word: word.isNotNull()).alias("words")).mapInArrow(count, "a string, b string, n long")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def pair_ratings(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(i, j, rating) in both directions: pointwise mutual information of the pairs of ``vocabulary`` (word, id)."""
    def ids(word: str, out: str) -> DataFrame:
        return vocabulary.select(F.col("word").alias(word), F.col("id").alias(out))

    known = pairs.join(ids("a", "i"), "a").join(ids("b", "j"), "b")
    there, back = F.struct("i", "j", "n"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), "n")
    twice = F.struct("i", "j", (2 * F.col("n")).alias("n"))
    both = materialize(known.select(F.inline(F.when(F.col("i") == F.col("j"), F.array(twice))
                                             .otherwise(F.array(there, back)))))
    totals = materialize(both.groupBy("i").agg(F.sum("n").cast("double").alias("_i")))
    whole = totals.agg(F.sum("_i")).first()[0] or 0.0
    others = totals.select(F.col("i").alias("j"), F.col("_i").alias("_j"))
    rating = F.log(F.col("n") / F.col("_i") * (F.lit(whole) / F.col("_j")))
    return both.join(totals, "i").join(others, "j").select("i", "j", rating.alias("rating"))


def word_vectors(texts: DataFrame, size: int, window: int = 5, min_count: int = 3, passes: int = 25, seed: int = 42,
                 tokens: str = "tokens", pairs_per_block: int = 250_000) -> DataFrame:
    """(word, vector): ``size`` numbers for every word found at least ``min_count`` times in ``texts``.

    A word that never stands near another one gets a small vector drawn by the seed.
    """
    counts = texts.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    vocabulary = materialize(global_row_number(counts.filter(F.col("_n") >= min_count), [F.desc("_n"), F.asc("word")], "id")
                             .select("word", F.col("id").cast("int").alias("id")))
    ratings = materialize(pair_ratings(near_pairs(texts, window, tokens), vocabulary))
    drawn = F.array(*[(unit_hash("word", F.lit(d), seed=seed) - 0.5) / size for d in range(size)])
    rows = ratings.count()
    if not rows:
        return vocabulary.select("word", drawn.alias("vector"))
    blocks = -(-rows // pairs_per_block)
    als = ALS(rank=size, maxIter=passes, seed=seed, implicitPrefs=True, numUserBlocks=blocks, numItemBlocks=blocks,
              userCol="i", itemCol="j", ratingCol="rating")
    # Dealt and ordered by the ids, so that one seed gives the same vectors whatever the layout of the texts.
    found = als.fit(ratings.repartition(blocks, "i").sortWithinPartitions("i", "j")).userFactors
    found = found.select("id", F.col("features").cast("array<double>").alias("_v")).filter(F.exists("_v", lambda x: x != 0))
    return vocabulary.join(found, "id", "left").select("word", F.coalesce("_v", drawn).alias("vector"))
