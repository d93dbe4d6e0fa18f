"""Shards of near-equal bytes by a histogram sort.

Every document has a 128-bit sort key: the hash of its text, then the hash of its
id. The exact number of bytes below candidate key boundaries is counted across
all partitions; each round narrows the candidates around the wanted byte counts
until every boundary is within the tolerance. Only then do the rows move, once.

Copies of a text stand side by side. A boundary falls between two texts as long
as that meets the tolerance; a group of copies larger than the tolerance is cut
inside, so one text that holds a third of all rows still spreads over shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight.llm.stage import drop_staged, staged

PROBES = 256
KEY_SPACE = 1 << 128
LOW_BITS = 1 << 64


def _packed(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Signed 64-bit pairs as 16-byte strings that compare like the pairs do."""
    out = np.empty((len(high), 2), dtype=">u8")
    out[:, 0] = high.view("u8") ^ np.uint64(1 << 63)
    out[:, 1] = low.view("u8") ^ np.uint64(1 << 63)
    return out.view("S16").ravel()


def _packed_bounds(bounds: list[int]) -> np.ndarray:
    return np.array([b.to_bytes(16, "big") for b in bounds], dtype="S16")


def _bytes_between(keys: DataFrame, probes: list[int]) -> dict[int, tuple[int, int, int]]:
    """Per gap between sorted probes: exact bytes, smallest and largest key in it."""
    edges = _packed_bounds(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            packed = _packed(batch["key_high"].to_numpy(), batch["key_low"].to_numpy())
            gap = np.searchsorted(edges, packed, side="right")
            order = np.lexsort((packed, gap))
            gap, packed, size = gap[order], packed[order], batch["size"].to_numpy()[order]
            first = np.flatnonzero(np.r_[True, gap[1:] != gap[:-1]])
            last = np.r_[first[1:], len(gap)] - 1
            hexed = [[k.ljust(16, b"\0").hex() for k in packed[at].tolist()] for at in (first, last)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gap[first].astype("i8")), pa.array(np.add.reduceat(size, first)),
                 pa.array(hexed[0], pa.string()), pa.array(hexed[1], pa.string())],
                ["gap", "bytes", "least", "most"])

    counted = (keys.mapInArrow(count, "gap long, bytes long, least string, most string")
               .groupBy("gap").agg(F.sum("bytes"), F.min("least"), F.max("most")))
    return {r[0]: (r[1], int(r[2], 16), int(r[3], 16)) for r in counted.collect()}


def find_splitters(keys: DataFrame, total: int, parts: int, tolerance: float) -> list[int]:
    """``parts - 1`` ascending keys so that the bytes below the i-th are i/parts of ``total``.

    ``keys`` has key_high, key_low and size. A boundary is accepted within
    ``tolerance`` of one part's bytes, or when a single key is left to place. The
    driver holds at most PROBES numbers per open boundary.
    """
    wanted = [total * i // parts for i in range(1, parts)]
    slack = tolerance * total / parts
    open_ranges = {i: (0, KEY_SPACE, 0) for i in range(len(wanted))}  # from, to, bytes below from
    found: dict[int, int] = {}
    while open_ranges:
        probes = set()
        for low, high, _ in open_ranges.values():
            for k in range(PROBES + 1):
                probe = low + (high - low) * k // PROBES
                if (high - 1) // LOW_BITS > low // LOW_BITS and 0 < k < PROBES:
                    probe = max(low, probe // LOW_BITS * LOW_BITS)
                probes.add(min(probe, KEY_SPACE - 1))
        edges = sorted(probes)
        gaps = _bytes_between(keys, edges)
        below = np.concatenate([[0], np.cumsum([gaps.get(g, (0,))[0] for g in range(len(edges) + 1)], dtype=object)])
        for i in list(open_ranges):
            # gap g holds the keys from edges[g - 1] up to, not including, edges[g]
            g = int(np.searchsorted(below[1:].astype("i8"), wanted[i], side="left"))
            if g not in gaps:  # fewer bytes than parts
                found[i] = edges[g - 1] if g else 0
                del open_ranges[i]
                continue
            size, least, most = gaps[g]
            before, after = int(below[g]), int(below[g]) + size
            start, stop = (edges[g - 1] if g else 0), (edges[g] if g < len(edges) else KEY_SPACE)
            nearest = (start, before) if wanted[i] - before <= after - wanted[i] else (stop, after)
            if abs(nearest[1] - wanted[i]) <= slack or least == most:
                found[i] = nearest[0] if least != most else (least if nearest[0] == start else least + 1)
                del open_ranges[i]
            else:
                open_ranges[i] = (least, most + 1, before)
    return sorted(found.values())


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id",
                   tolerance: float = 0.005, piece_bytes: int = 32 << 20) -> DataFrame:
    """All rows with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    A row weighs the UTF-8 bytes of its text plus one; a null text weighs one. Each
    shard is built from pieces of about ``piece_bytes``, so no task holds a shard; the
    offsets broadcast to number the slots are one row per piece.
    Null ids and repeated rows are placed like others; rows equal in text and id
    share a key and stay in one piece. An empty table gives an empty result. Columns
    named like the added ones are replaced.
    """
    spark = docs.sparkSession
    added = ["shard", "slot", "_high", "_low", "_piece"]
    rows = docs.drop(*added).withColumns({
        "_high": F.xxhash64(text), "_low": F.xxhash64(F.lit(1), F.col(row_id))})
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    keys, path = staged(rows.select(F.col("_high").alias("key_high"), F.col("_low").alias("key_low"),
                                    size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    edges = _packed_bounds(find_splitters(keys, total, shards, tolerance) if total else [])

    @F.pandas_udf("int")
    def shard(high: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, _packed(high.to_numpy(), low.to_numpy()), side="right").astype("i4"))

    pieces = max(1, math.ceil(total / shards / piece_bytes))
    piece = F.pmod("_low", F.lit(pieces))
    counts = (keys.withColumnRenamed("key_low", "_low").groupBy(shard("key_high", "_low").alias("shard"),
                                                                piece.alias("_piece")).count())
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spark.createDataFrame(
        counts.select("shard", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")).collect(),
        "shard int, _piece long, _offset long")
    drop_staged(spark, path)
    place = Window.partitionBy("shard", "_piece").orderBy("_high", "_low")
    return (rows.withColumn("shard", shard("_high", "_low")).withColumn("_piece", piece)
            .withColumn("_place", F.row_number().over(place))
            .join(F.broadcast(offsets), ["shard", "_piece"])
            .withColumn("slot", F.col("_offset") + F.col("_place") - 1)
            .select(*[c for c in rows.columns if c not in added], "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, with its size, text checksum and slot."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").withColumns({
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"),
        "text_crc32": F.crc32(F.col("text").cast("binary"))})
    return shard_by_bytes(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
