"""Language of whole texts from averaged subword embeddings.

A text is the average of the embeddings of its hashed byte runs; a linear softmax on
top names the language. Both are trained together by stochastic gradient descent on a
bounded sample of labelled documents. After training, embedding and classifier fold
into one small table, so a prediction is a sum of table rows over the whole text.
Scores are calibrated on labelled documents that training did not see, and so is the
score below which a prediction is rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.stage import id_remainder, unit_hash
from cellsight.llm.words import text_bytes

RUNS = (3, 4)            # lengths of the hashed byte runs
BUCKET_BITS = 16
DIMENSIONS = 16
BLOCK = 1 << 20
UNKNOWN = "und"
# Letters in lower case; digits, punctuation and white space all read as a space.
_FOLD = np.array([b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], "u1")


def padded(text: str | Column) -> Column:
    """The text with spaces around it, so that even the shortest has a full byte run."""
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" " * (max(RUNS) - 1)))


def _buckets(data: np.ndarray, run: int) -> np.ndarray:
    """Bucket of the byte run that begins at each position but the last ``run - 1``."""
    folded = _FOLD[data].astype("u4")
    code = folded[:len(folded) - run + 1].copy()
    for j in range(1, run):
        code = (code << np.uint32(8)) | folded[j:len(folded) - run + 1 + j]
    return ((code + np.uint32(run)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def mean_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Average of the table's rows over every text's byte runs, in blocks of bounded size."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    for run in RUNS:
        end = len(data) - run + 1
        for low in range(0, end, BLOCK):
            high = min(low + BLOCK, end)
            rows = table[_buckets(data[low:high + run - 1], run)]
            for j in range(1, run):  # runs that would reach into the next text
                across = offsets[1:] - j
                rows[across[(across >= low) & (across < high)] - low] = 0
            first = int(np.searchsorted(offsets, low, side="right")) - 1
            last = int(np.searchsorted(offsets, high, side="left"))
            sums[first:last] += np.add.reduceat(rows, np.maximum(offsets[first:last] - low, 0))
    runs = sum(np.diff(offsets) - run + 1 for run in RUNS)
    return sums / runs[:, None]


def _bags(texts: DataFrame) -> DataFrame:
    """(row_key, lang, buckets, weights): each text's distinct buckets and their shares."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids, weights = [], []
            for a, b in zip(offsets, offsets[1:]):
                found, n = np.unique(np.concatenate([_buckets(data[a:b], run) for run in RUNS]), return_counts=True)
                ids.append(found.astype("i4"))
                weights.append((n / n.sum()).astype("f4"))
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["lang"], pa.array(ids, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))],
                ["row_key", "lang", "buckets", "weights"])

    return texts.mapInArrow(count, "row_key long, lang string, buckets array<int>, weights array<float>")


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray        # (buckets, languages)
    bias: np.ndarray
    sharpness: float         # scales the logits so that scores are honest probabilities
    reject_below: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return softmax((means + self.bias) * self.sharpness)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, languages: list[str], seed: int = 3,
          epochs: int = 4, rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and softmax weights by stochastic gradient descent; returns their product and the bias.

    Steps on embeddings are divided by the sum of squared shares, so that a short and a
    long text move their averages equally far.
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype("f4")
    weights, bias = rng.normal(0, 0.5, (len(languages), DIMENSIONS)).astype("f4"), np.zeros(len(languages), "f4")
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, shares = bags[i]
            hidden = shares @ embedding[ids]
            error = softmax((weights @ hidden + bias)[None])[0]
            error[target[i]] -= 1
            now = np.float32(rate * (1 - step / steps))
            back = error @ weights
            weights -= now * np.outer(error, hidden)
            bias -= now * np.float32(0.1) * error
            embedding[ids] -= np.outer(now * shares / (shares @ shares), back)
            step += 1
    return embedding @ weights.T, bias


def calibrated(rows: pa.Table, keep: float) -> LanguageModel:
    """Train on ``rows`` (row_key, lang, buckets, weights), but for every fifth one, which calibrates the scores."""
    rows = rows.sort_by([("row_key", "ascending"), ("lang", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    target = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()])
    bags = [(ids.values.to_numpy(), shares.values.to_numpy()) for ids, shares in zip(rows["buckets"], rows["weights"])]
    apart = np.arange(len(bags)) % 5 == 4
    table, bias = train([b for b, a in zip(bags, apart) if not a], target[~apart], languages)
    model = LanguageModel(languages, table.astype("f4"), bias, 1.0, 0.0)
    if apart.any():
        means = np.stack([(table[ids] * share[:, None]).sum(axis=0) for (ids, share), a in zip(bags, apart) if a])
        truth = target[apart]
        grid = np.geomspace(0.1, 10, 41)
        losses = [-np.log(softmax((means + bias) * s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in grid]
        model.sharpness = float(grid[int(np.argmin(losses))])
        found = model.probabilities(means)
        right = found.max(axis=1)[found.argmax(axis=1) == truth]
        model.reject_below = float(np.quantile(right, 1 - keep)) if len(right) else 0.0
    return model


def fit(labelled: DataFrame, per_language: int = 500, keep: float = 0.999) -> LanguageModel | None:
    """Train on about ``per_language`` documents of each language (row_key, text, lang); None without any.

    A fifth of them is kept apart to calibrate scores. The rejection bound is the score
    that all but 1 - ``keep`` of its rightly named documents reach. The bounded sample is
    brought together in one task, which trains; the driver only gets the finished model.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample := [b for b in batches if len(b)]:
            model = pickle.dumps(calibrated(pa.Table.from_batches(sample), keep))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    draw, rates = unit_hash(F.col("row_key"), seed=5), F.create_map(
        *[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, per_language / n)])
    sample = labelled.filter(draw < rates[F.col("lang")])
    trained = _bags(sample.withColumn("text", padded("text"))).repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(trained["model"]) if trained else None


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Every row with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A null text or one without a letter is ``und`` with score 0 and not accepted, as is
    everything without a model. Repeated rows get equal results; an empty table gives an
    empty result; columns named like the added ones are replaced.
    """
    kind = "struct<lang:string,score:double>"

    @F.arrow_udf(kind)
    def name(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = model.probabilities(mean_scores(data, offsets, model.table))
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in found.argmax(axis=1)], pa.string()), pa.array(found.max(axis=1))],
            ["lang", "score"])

    rows = docs.drop("lang_pred", "score", "accepted")
    # marked as not deterministic so that a later filter does not run it a second time
    named = name.asNondeterministic()(padded(text)) if model else F.lit(None).cast(kind)
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.col("_named").isNotNull()
    return rows.withColumn("_named", named).select(
        *rows.columns, F.when(readable, F.col("_named.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(readable, F.col("_named.score")).otherwise(0.0).alias("score"),
        (readable & (F.col("_named.score") >= (model.reject_below if model else 1.0))).alias("accepted"))


def labelled_texts(docs: DataFrame) -> DataFrame:
    """Documents whose language may be learned from: those of two thirds of all ids."""
    return docs.filter((id_remainder(F.col("doc_id"), 3) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()
                       ).select(F.col("doc_id").alias("row_key"), "text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them was kept from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(labelled_texts(docs))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
