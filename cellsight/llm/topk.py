"""Exact highest inner products by norm buckets.

Vectors are grouped by length, so that one bucket holds vectors of similar norm. A
query meets a bucket with a threshold taken from exact products with its first
vectors; divided by both norms it is a cosine that any better vector must reach. A
low threshold prunes by length alone; a high one also prunes by the query's largest
coordinate, whose value it confines to an interval. What is left is verified with
exact products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 1024
BUCKET_ROWS = 16384
QUERY_ROWS = 4096
BAND_WIDTH = 0.05      # buckets hold norms within about 5 %
COORDINATE_FROM = 0.5  # local cosine from which coordinate pruning pays
HITS = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, vec: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``ints``: floor(scale * x) of each component; rows whose vector is null, empty or not fully finite are left out."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size(vec) > 0) & finite).withColumn(
        "ints", F.transform(vec, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _interval(cosine: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of a unit vector's coordinate whose cosine with a unit query (coordinate q) is at least ``cosine``."""
    spread = np.sqrt(np.clip(1 - cosine**2, 0, None) * np.clip(1 - q**2, 0, None))
    low = np.where(-q >= cosine, -1.0, cosine * q - spread)
    high = np.where(q >= cosine, 1.0, cosine * q + spread)
    return low - 1e-9, high + 1e-9


def bucket_hits(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, ids and scores of its ``k`` best vectors of this bucket; ties go to smaller ids.

    Products are computed in floating point only where every partial sum stays below
    2**53, and in 64-bit integers otherwise, so they are exact.
    """
    exact_type = "f8" if float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1] < 2**53 else "i8"
    norms = np.sqrt((vectors.astype("f8") ** 2).sum(axis=1))
    order = np.lexsort((ids, -norms))
    vectors, ids, norms = vectors[order].astype(exact_type), ids[order], norms[order]
    unit = vectors / np.maximum(norms, 1e-300)[:, None]
    head = min(len(ids), 4 * (k + 1))
    for q, query_id in zip(queries.astype(exact_type), query_ids):
        norm = math.sqrt(float((q.astype("f8") ** 2).sum()))
        first = (vectors[:head] @ q)[ids[:head] != query_id]
        keep = np.arange(len(ids))
        if len(first) >= k and norm > 0:
            floor = float(np.partition(first, len(first) - k)[len(first) - k])
            if floor > 0:
                # norms fall, so length pruning keeps a prefix
                keep = keep[:np.searchsorted(-norms, -(floor / norm) * (1 - 1e-12), side="right")]
                cosine = floor / (norm * norms[keep])
                if len(keep) and cosine.min() >= COORDINATE_FROM:
                    focus = int(np.abs(q).argmax())
                    low, high = _interval(np.minimum(cosine, 1.0), float(q[focus]) / norm)
                    at = unit[keep, focus]
                    keep = keep[(at >= low) & (at <= high)]
        keep = keep[ids[keep] != query_id]
        scores = vectors[keep] @ q if len(keep) < len(ids) - 1 else (vectors @ q)[keep]
        if len(scores) > k:
            worst = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep, scores = keep[scores >= worst], scores[scores >= worst]
        best = np.lexsort((ids[keep], -scores))[:k]
        yield query_id, ids[keep][best], scores[best].astype("i8")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, row_id: str = "vec_id") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products with other rows' vectors.

    Both tables have ``row_id`` and ``ints`` (see ``integer_vectors``); vectors of
    another dimension than a query's are not compared with it. Equal scores rank by
    smaller id. A query with fewer than ``k`` other rows gets them all. An empty table
    gives an empty result; rows with a null id take no part.

    Queries and vectors meet in blocks of at most about QUERY_ROWS by BUCKET_ROWS rows,
    each block a task of its own; only ``k`` rows per query leave it.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("ints", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    banded = vectors.filter(F.col(row_id).isNotNull()).select(
        F.col(row_id).alias("vec_id"), "ints", F.size("ints").alias("dim"),
        F.floor(F.log1p(norm) / BAND_WIDTH).cast("int").alias("band"))
    bands = banded.groupBy("dim", "band").count().collect()  # a row for every 5 % of norm
    parts = spark.createDataFrame([(r["dim"], r["band"], -(-r["count"] // BUCKET_ROWS)) for r in bands],
                                  "dim int, band int, parts int")
    asked = queries.filter(F.col(row_id).isNotNull())
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    dealt = banded.join(F.broadcast(parts), ["dim", "band"]).select(
        "vec_id", "ints", "dim", "band", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    buckets = parts.select("dim", "band", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    sent = asked.select(F.col(row_id).alias("query_id"), F.col("ints").alias("query"), F.size("ints").alias("dim"),
                        F.pmod(F.xxhash64(F.lit(1), row_id), F.lit(blocks)).cast("int").alias("block")).join(
                            F.broadcast(buckets), "dim")
    key = ["dim", "band", "part", "block"]

    def best(bucket: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if bucket.empty or own.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")
        found = list(bucket_hits(np.stack(bucket["ints"].to_numpy()), bucket["vec_id"].to_numpy(),
                                 np.stack(own["query"].to_numpy()), own["query_id"].to_numpy(), k))
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]),
                             "score": np.concatenate([f[2] for f in found])})

    hits = dealt.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(best, HITS)
    ranked = hits.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector with all others."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return top_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
