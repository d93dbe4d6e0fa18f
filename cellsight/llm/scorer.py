"""Quality scores from document statistics through random Fourier features.

Statistics of a text's bytes and words are mapped to random cosines, whose inner
products approximate a Gaussian kernel. A ridge regression on them is fitted from
normal equations that every partition sums for itself. Isotonic calibration on
labelled documents kept apart turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.stage import drop_staged, id_remainder, staged, unit_hash
from cellsight.llm.words import text_bytes, word_hashes

FEATURES = 256
# Byte classes whose shares describe a text.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:", b"!?", b"|", b"#*$%&<>",
           b"'\"()[]{}-_/\\@=+~^`"]
_IN_CLASS = np.stack([np.isin(np.arange(256), list(c)) for c in CLASSES] + [np.arange(256) >= 0xC0])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """(rows, statistics): shares of byte classes, word lengths, repeated words and word pairs, size."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    full = np.flatnonzero(size)
    out = np.zeros((len(size), len(_IN_CLASS) + 5))
    if not len(full):
        return out
    for k, table in enumerate(_IN_CLASS):
        out[full, k] = np.add.reduceat(table[data], offsets[full], dtype="i8") / size[full]
    hashes, first = word_hashes(data, offsets)
    pairs = hashes[:-1] * np.uint64(31) + hashes[1:]
    for i in full:
        a, b = first[i], first[i + 1]
        if b > a:
            out[i, -5] = (size[i] - out[i, 2] * size[i]) / (b - a)
            out[i, -4] = len(np.unique(hashes[a:b])) / (b - a)
            out[i, -3] = len(np.unique(pairs[a:b - 1])) / max(1, b - a - 1)
            out[i, -2] = np.log1p(b - a)
    out[:, -1] = np.log1p(size)
    return out


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.spread, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.knots), 0, 1)


def isotonic_knots(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps that fit the labels best (pooled violators), each at the middle of its pool."""
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of raw scores
    for x, y in zip(raw[order], label[order]):
        pools.append([float(y), 1.0, float(x)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at, rate = np.array([[p[2] / p[1], (p[0] + 0.01) / (p[1] + 0.02)] for p in pools]).T
    # straight lines between the pools, and beyond the outermost, keep scores apart that differ
    return np.r_[at[0] - 1, at, at[-1] + 1], np.r_[0.0, np.maximum.accumulate(rate), 1.0]


def fit(labelled: DataFrame, ridge: float = 1e-3, width: float = 4.0, seed: int = 9
        ) -> QualityModel | None:
    """Fit on a bounded table of labelled documents (row_key, text, quality); None without any.

    A quarter of them is kept apart for the calibration.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["quality"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))],
                ["row_key", "quality", "stats"])

    sample, path = staged(labelled.select("row_key", F.col("quality").cast("double").alias("quality"), "text").mapInArrow(
        measure, "row_key long, quality double, stats array<double>"))
    width_of = len(_IN_CLASS) + 5
    moments = sample.agg(*[f(F.col("stats")[k]) for k in range(width_of) for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        drop_staged(labelled.sparkSession, path)
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-6),
                         rng.normal(0, 1 / width, (width_of, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.stack(batch["stats"].to_numpy(zero_copy_only=False)))
                total += z.T @ np.column_stack([z, batch["quality"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["i", "sums"])

    apart = F.pmod(F.xxhash64(F.lit(2), "row_key"), F.lit(4)) == 3
    summed = (sample.filter(~apart).mapInArrow(equations, "i long, sums array<double>")
              .select("i", F.posexplode("sums").alias("j", "x")).groupBy("i", "j").agg(F.sum("x")).toPandas().to_numpy())
    left = np.zeros((FEATURES + 1, FEATURES + 2))
    left[summed[:, 0].astype(int), summed[:, 1].astype(int)] = summed[:, 2]
    rows = max(1.0, left[-1, -2])
    model.weights = np.linalg.solve(left[:, :-1] + ridge * rows / FEATURES * np.eye(FEATURES + 1), left[:, -1])
    held = sample.filter(apart).select("row_key", "quality", "stats").toArrow().sort_by("row_key")
    drop_staged(labelled.sparkSession, path)
    if held.num_rows:
        raw = model.raw(np.array(held["stats"].to_pylist()))
        model.knots = isotonic_knots(raw, held["quality"].to_numpy())
    return model


def with_quality_score(docs: DataFrame, model: QualityModel | None, text: str = "text", good_from: float = 0.7) -> DataFrame:
    """Every row with ``score``, the probability (0 to 1) of being good, and ``predicted`` (1 from ``good_from`` on).

    A null text is scored as an empty one. Without a model every score is 0. Repeated rows
    get equal scores; an empty table gives an empty result; columns named like the added
    ones are replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_statistics(texts)))

    rows = docs.drop("score", "predicted")
    return rows.withColumn("score", score.asNondeterministic()(text) if model else F.lit(0.0)).withColumn(
        "predicted", (F.col("score") >= good_from).cast("int"))


def labelled_texts(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """About ``fit_rows`` labelled documents of the three quarters of all ids that may be learned from."""
    known = labels.filter((id_remainder(F.col("doc_id"), 4) != 2) & F.col("quality").isNotNull())
    sample = known.filter(unit_hash(F.col("doc_id"), seed=13) < fit_rows / max(1, known.count()))
    return docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "quality")), "doc_id").select(
        F.col("doc_id").alias("row_key"), "text", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels was kept from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(labelled_texts(docs, labels))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    return with_quality_score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
