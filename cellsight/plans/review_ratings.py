"""Star ratings read from review texts, so that reviews without stars count for their hotel too."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.functions.hashing import in_share
from cellsight.functions.text import clean_text, tokenize
from cellsight.session import materialize
from cellsight.sources.reviews import REVIEW_KEYS, review_scan
from cellsight.sources.tables import read_table
from cellsight.sources.writers import write_dated

WORDS = 1 << 16


@dataclass
class RatingModelling:
    """Learns stars from the words of a repeatable 70% of the rated reviews, and rates all of them.

    Which words a review has, hashed into a fixed number of places, feeds a strongly regularised
    logistic regression: texts are short against the number of words, and stars are noisy.
    """

    spark: SparkSession
    data_dir: str
    seed: int = defaults.DEFAULT_SEED

    @cached_property
    def reviews(self) -> DataFrame:
        """Every review with its stars (null when the guest gave none), its words and whether it is learned from."""
        ratings = read_table(self.spark, self.data_dir, "review_ratings").select("file_name", "review_key", "stars").distinct()
        rated = review_scan(self.spark, self.data_dir).join(ratings, ["file_name", "review_key"], "left")
        words = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=WORDS, binary=True)
        rows = words.transform(rated.withColumn("_tokens", tokenize(clean_text(F.col("text")))))
        learned = F.col("stars").isNotNull() & in_share("file_name", "review_key", seed=self.seed)
        return materialize(rows.select(*REVIEW_KEYS, "stars", "features", learned.alias("is_train")))

    @cached_property
    def model(self) -> LogisticRegressionModel | None:
        """None when there is nothing to learn from."""
        train = self.reviews.filter("is_train")
        return None if train.isEmpty() else LogisticRegression(
            labelCol="stars", predictionCol="stars_pred", regParam=0.3, maxIter=30).fit(train)

    @cached_property
    def rated(self) -> DataFrame:
        """All reviews with ``stars_pred``, read from the text alone, and the ``probabilities`` of each number of stars."""
        if self.model is None:
            return self.reviews.select("*", F.lit(None).cast("int").alias("stars_pred"), F.lit(None).cast("array<double>").alias("probabilities"))
        return self.model.transform(self.reviews).withColumns(
            {"stars_pred": F.col("stars_pred").cast("int"), "probabilities": vector_to_array("probability")})

    def holdout_metrics(self) -> DataFrame:
        """(reviews, accuracy, log_loss) over the rated reviews that were not learned from."""
        held_out = self.rated.filter("stars is not null and not is_train")
        given = F.coalesce(F.get("probabilities", F.col("stars")), F.lit(0.0))
        return held_out.agg(F.count(F.lit(1)).alias("reviews"), F.avg((F.col("stars") == F.col("stars_pred")).cast("double")).alias("accuracy"),
                            F.avg(-F.log(F.greatest(given, F.lit(1e-15)))).alias("log_loss"))

    def hotels(self) -> DataFrame:
        """(file_name, mean_stars, reviews): predicted stars count where the guest gave none."""
        return self.rated.groupBy("file_name").agg(F.avg(F.coalesce("stars", "stars_pred")).alias("mean_stars"), F.count(F.lit(1)).alias("reviews"))


def review_rating_job(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Every review with the stars that its guest gave and those that its text suggests."""
    return RatingModelling(spark, data_dir, seed).rated.select(*REVIEW_KEYS, "stars", "stars_pred")


def run_review_rating_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: str,
                          seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Save the model, and write the hold-out report and one row per hotel, replacing those of the same date."""
    run = RatingModelling(spark, data_dir, seed)
    if run.model is not None:
        run.model.write().overwrite().save(os.path.join(out_dir, "models", f"stars_{run_date}"))
    write_dated(run.holdout_metrics(), os.path.join(out_dir, "rating_report"), run_date)
    write_dated(run.hotels(), os.path.join(out_dir, "hotel_stars"), run_date)
    return run.rated.select(*REVIEW_KEYS, "stars", "stars_pred")
