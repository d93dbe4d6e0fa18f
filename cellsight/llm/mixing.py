"""Mix sources to target weights, exactly and repeatably.

Each source is cut into blocks by a random order of its documents. A source's
target says how many blocks the mix takes from it, whole passes first, then part
of another. A splitting tree then divides those block quotas among the output
shards: each node gives its left half a multivariate hypergeometric draw, so each
shard gets what a random deal of all blocks would have given it. Blocks go to
shards disjointly in their permuted order and are shuffled inside each shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.stage import drop_staged, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BITS_PER_ROUND = 8


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight; no target above ``most`` times its size, the excess reshared."""
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards, sources) block counts: sums equal ``quotas``, shard totals differ by at most one."""
    if shards == 1:
        return quotas[None, :]
    total, left = int(quotas.sum()), shards // 2
    taken = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


@dataclass
class SourcePlan:
    """How much of one source the mix takes, in blocks of its random order."""

    source: str | None
    size: int
    target: float
    bits: int = 0          # the source has 2**bits blocks
    passes: int = 0        # whole passes over the source
    cut: int = 0           # blocks below this one are taken once more
    rest: float = 0.0      # words still wanted from block ``cut``


def _fill(rest: float, rows: list[tuple[int, int]]) -> list[int]:
    """Keys of the rows, in random order, that fill ``rest`` words as closely as whole rows can."""
    chosen, missed = [], []
    for key, size in sorted(rows):
        if size <= rest:
            chosen.append(key)
            rest -= size
        else:
            missed.append((size, key))
    if missed and min(missed)[0] - rest < rest:
        chosen.append(min(missed)[1])
    return chosen


def mix_sources(docs: DataFrame, size: Column, source: str = "source", row_id: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, shards: int = 16, seed: int = 7,
                block_docs: int = 256) -> DataFrame:
    """Every row with ``source_size``, ``target`` and ``mix_shards``: one shard for each time the mix takes it.

    Sources in code-point order, null last, take ``weights`` in turn; the mix is as
    large as the input. A row taken n times has n entries in ``mix_shards``; rows
    that the mix leaves out have none. Rows of size zero are taken like their block.
    An empty table gives an empty result; repeated rows are taken or left together.

    The driver holds one plan per source and, of one block per source, the ids and
    sizes (about ``block_docs`` rows): sources are assumed to be a list that people
    keep, not one per document.
    """
    spark = docs.sparkSession
    rows = docs.drop("source_size", "target", "mix_shards")
    order = F.xxhash64(F.lit(seed), F.col(row_id))
    place = F.shiftrightunsigned(order, 1)  # 63 random bits
    sizes, path = staged(rows.select(F.col(source).alias("source"), order.alias("key"), place.alias("place"),
                                     size.alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    plans = []
    for r, target in zip(totals, targets):
        plan = SourcePlan(r["source"], r["size"], target, max(0, math.ceil(math.log2(r["n"] / block_docs))))
        plan.passes = min(MAX_PASSES, int(target // r["size"])) if r["size"] else 1
        plan.rest = target - plan.passes * r["size"] if r["size"] else 0.0
        plans.append(plan)
    _find_cuts(sizes, plans)
    extra = _fill_last_blocks(sizes, plans)
    drop_staged(spark, path)

    quotas = np.array([(p.passes << p.bits) + p.cut + 1 for p in plans], dtype="i8")
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)).cumsum(axis=0).T if plans else []
    table = spark.createDataFrame(
        [(p.source, p.size, p.target, p.bits, p.passes, p.cut, keys, [int(x) for x in ends])
         for p, keys, ends in zip(plans, extra, dealt)],
        "_source string, source_size long, target double, _bits int, _passes int, _cut long, "
        "_extra array<long>, _ends array<long>")
    block = F.expr("shiftrightunsigned(_place, 63 - _bits)")
    again = (F.col("_block") < F.col("_cut")) | (
        (F.col("_block") == F.col("_cut")) & F.array_contains("_extra", F.col("_key")))
    unit_shard = F.transform(
        F.filter(F.array(*[F.lit(i) for i in range(MAX_PASSES)]),
                 lambda i: i < F.col("_passes") + again.cast("int")),
        lambda i: F.size(F.filter("_ends", lambda e: e <= F.expr("shiftleft(1L, _bits)") * i + F.col("_block"))))
    return (rows.withColumns({"_key": order, "_place": place})
            .join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("_block", block)
            .withColumn("mix_shards", unit_shard)
            .select(*rows.columns, "source_size", "target", "mix_shards"))


def _find_cuts(sizes: DataFrame, plans: list[SourcePlan]) -> None:
    """Find the block in which each source's last pass ends, from exact word counts of ever smaller ranges."""
    spark, found = sizes.sparkSession, [0] * len(plans)
    while any(found[i] < p.bits for i, p in enumerate(plans)):
        steps = [min(BITS_PER_ROUND, p.bits - found[i]) for i, p in enumerate(plans)]
        asked = spark.createDataFrame(
            [(i, p.source, found[i], p.cut, found[i] + steps[i]) for i, p in enumerate(plans) if steps[i]],
            "i int, asked string, done int, cut long, bits int")
        counted = (sizes.join(F.broadcast(asked), F.col("source").eqNullSafe(F.col("asked")))
                   .filter("shiftrightunsigned(place, 63 - done) = cut")
                   .groupBy("i", F.expr("shiftrightunsigned(place, 63 - bits)").alias("block"))
                   .agg(F.sum("size").alias("size")).collect())
        blocks: dict[int, dict[int, int]] = {}
        for r in counted:
            blocks.setdefault(r["i"], {})[r["block"]] = r["size"]
        for i, p in enumerate(plans):
            if not steps[i]:
                continue
            first = p.cut << steps[i]
            p.cut = first + (1 << steps[i]) - 1
            for b in range(first, p.cut):
                size = blocks.get(i, {}).get(b, 0)
                if size > p.rest:
                    p.cut = b
                    break
                p.rest -= size
            found[i] += steps[i]


def _fill_last_blocks(sizes: DataFrame, plans: list[SourcePlan]) -> list[list[int]]:
    """Of the block where each source's last pass ends, the rows that come closest to its target."""
    asked = sizes.sparkSession.createDataFrame(
        [(i, p.source, p.bits, p.cut) for i, p in enumerate(plans)], "i int, asked string, bits int, cut long")
    rows = (sizes.join(F.broadcast(asked), F.col("source").eqNullSafe(F.col("asked")))
            .filter("shiftrightunsigned(place, 63 - bits) = cut")
            .groupBy("i", "key").agg(F.sum("size").alias("size")).collect())
    per_plan: list[list[tuple[int, int]]] = [[] for _ in plans]
    for r in rows:
        per_plan[r["i"]].append((r["key"], r["size"]))
    return [_fill(p.rest, own) for p, own in zip(plans, per_plan)]


def mixed_rows(mixed: DataFrame, row_id: str = "doc_id", seed: int = 7, slices: int = 8) -> DataFrame:
    """The mix itself: each row as often as it was taken, by shard, in random order within a shard's slices."""
    dealt = mixed.withColumn("mix_shard", F.explode("mix_shards")).drop("mix_shards")
    dealt = dealt.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("mix_shard"), F.col(row_id)))
    return (dealt.repartition("mix_shard", F.pmod("_draw", F.lit(slices)))
            .sortWithinPartitions("mix_shard", "_draw").drop("_draw"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target, and the shards they go to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(sized, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken"),
        F.col("mix_shards").alias("shards"))
