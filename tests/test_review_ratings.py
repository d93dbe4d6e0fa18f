"""Stars read from texts: better than guessing, from the text alone, none of them learned from hold-out reviews."""

import os

from pyspark.sql import functions as F

from cellsight.plans.review_ratings import RatingModelling, run_review_rating_job
from cellsight.sources.reviews import review_scan


def test_ratings(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.1")
    run = RatingModelling(spark, data_dir)
    held_out = run.rated.filter("stars is not null and not is_train")
    report = run.holdout_metrics().first()
    common = max(r["count"] for r in held_out.groupBy("stars").count().collect())
    assert report["reviews"] == held_out.count() >= 500 and report["accuracy"] > common / report["reviews"]
    rated = run.rated.join(review_scan(spark, data_dir), ["file_name", "line_no", "review_key"])
    assert rated.groupBy("text").agg(F.countDistinct("stars_pred").alias("n")).filter("n != 1").count() == 0

    # other stars on hold-out reviews change nothing
    ratings = spark.read.parquet(os.path.join(data_dir, "review_ratings.parquet"))
    aside = held_out.select("file_name", "review_key", F.lit(True).alias("aside")).distinct()
    os.symlink(os.path.join(data_dir, "review_lines.parquet"), os.path.join(scratch, "review_lines.parquet"))
    ratings.join(aside, ["file_name", "review_key"], "left").withColumn(
        "stars", F.when(F.col("aside"), 6 - F.col("stars")).otherwise(F.col("stars"))).select(*ratings.columns).write.parquet(
            os.path.join(scratch, "review_ratings.parquet"))
    key = lambda rows: sorted(tuple(r) for r in rows.select("file_name", "line_no", "review_key", "stars_pred").collect())
    assert key(RatingModelling(spark, scratch).rated) == key(run.rated)


def test_outputs_and_no_stars_at_all(spark, sf0001, scratch):
    rated = run_review_rating_job(spark, sf0001, os.path.join(scratch, "out"), "20260708")
    assert rated.filter("stars_pred is null").count() == 0
    assert spark.read.parquet(os.path.join(scratch, "out", "hotel_stars")).count() > 0
    os.symlink(os.path.join(sf0001, "review_lines.parquet"), os.path.join(scratch, "review_lines.parquet"))
    spark.read.parquet(os.path.join(sf0001, "review_ratings.parquet")).withColumn("stars", F.lit(None).cast("int")).write.parquet(
        os.path.join(scratch, "review_ratings.parquet"))
    none = run_review_rating_job(spark, scratch, os.path.join(scratch, "none"), "20260708")
    assert none.count() == rated.count() and none.filter("stars_pred is not null").count() == 0
