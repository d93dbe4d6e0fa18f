"""From raw documents to token ids, in five stages.

Every stage takes all documents that the one before it kept. Its result is written to the
cluster's shared checkpoint folder and read again, so a lost executor costs at most one
stage's work.

The documents need doc_id, text, lang and source; other columns pass through. Rows may repeat,
and any column may be null:

- A null or empty text fails the quality rules. Without labels, only their fixed rules decide.
- Without a document whose language is known there is nothing to learn, and all are kept.
- Documents without a source are a source of their own in the mix.
- An empty table gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm import langid, mixing, near_copies, pieces, quality
from cellsight.llm.stage import drop_staged, staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.with_verdicts(docs, labels).filter("kept").select(*docs.columns)


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, if there are any to learn languages from."""
    model = langid.fit(langid.labelled_texts(docs))
    if model is None:
        return docs
    return langid.with_language(docs, model).filter("accepted").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's documents as often as its weight asks, in the mix's order."""
    return mixing.mixed_rows(mixing.mix_sources(docs, mixing.word_count("text"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return pieces.with_ids(docs).select("doc_id", "source", F.size("ids").alias("n_ids"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_readable),
    ("near copies", keep_one_copy),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ids of the corpus made from the documents table."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        docs, path = staged(stage(spark, docs, sf_dir))
        if before:
            drop_staged(spark, before)
        before = path
    return docs
