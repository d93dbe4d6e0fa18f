"""How good hotels are by their guests' reviews, and whether those reviews can be trusted."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight.functions.text import clean_text, keyword_grade
from cellsight.plans.reviews import CLEAN_TEXT_SQL, KEYWORD_LABEL_SQL
from cellsight.sources.reviews import REVIEW_SCAN_SQL, review_quarantine, review_scan
from cellsight.sources.tables import read_table
from cellsight.sources.writers import write_dated


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review: rows equal in file, key and text were scraped twice and keep their first line."""
    return reviews.groupBy("file_name", "review_key", "text").agg(F.min("line_no").alias("line_no"))


def hotels_per_text(reviews: DataFrame) -> DataFrame:
    """(clean, text_hotels): in how many files each cleaned text stands. A common text is one row per file before it is counted."""
    return reviews.select("clean", "file_name").distinct().groupBy("clean").agg(F.count(F.lit(1)).alias("text_hotels"))


def hotel_quality(reviews: DataFrame) -> DataFrame:
    """Each review's grade beside its hotel's mean, the mean without it, and the hotels that have its text."""
    graded = distinct_reviews(reviews).select("file_name", "line_no", "review_key", keyword_grade(F.col("text")).alias("grade"),
                                              clean_text(F.col("text")).alias("clean"))
    totals = graded.groupBy("file_name").agg(F.sum("grade").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    quality = F.col("_sum") / F.col("_n")
    others = F.when(F.col("_n") > 1, (F.col("_sum") - F.col("grade")) / (F.col("_n") - 1))
    return graded.join(totals, "file_name").join(hotels_per_text(graded), "clean").select(
        "file_name", "line_no", "review_key", "grade", quality.alias("hotel_quality"),
        (quality - others).alias("contribution"), "text_hotels")


def hotel_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each review contributes to its hotel's rating, and whether its text also stands under other hotels."""
    return hotel_quality(review_scan(spark, data_dir))


def run_hotel_quality_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: str) -> DataFrame:
    """Write malformed review lines to the quarantine, and one row per hotel with its quality."""
    write_dated(review_quarantine(spark, data_dir), os.path.join(out_dir, "review_quarantine"), run_date)
    hotels = hotel_quality_job(spark, data_dir).groupBy("file_name").agg(
        F.first("hotel_quality").alias("hotel_quality"), F.count(F.lit(1)).alias("reviews"))
    write_dated(hotels, os.path.join(out_dir, "hotel_quality"), run_date)
    return hotels


def review_authenticity(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per hotel and month: stars against all earlier ones, copied texts, guests with a single review."""
    rated = (distinct_reviews(reviews).select("file_name", "review_key", clean_text(F.col("text")).alias("clean"))
             .join(ratings.distinct(), ["file_name", "review_key"]))
    first_use = rated.groupBy("clean").agg(F.min("review_time").alias("_first"))
    per_guest = rated.groupBy("guest_id").agg(F.count(F.lit(1)).alias("_reviews"))
    months = (rated.join(first_use, "clean").join(per_guest, "guest_id")
              .groupBy("file_name", F.date_format("review_time", "yyyyMM").alias("month_id")).agg(
                  F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("_stars"), F.count("stars").alias("_rated"),
                  F.count_if(F.col("_first") < F.col("review_time")).alias("copied"),
                  F.count_if(F.col("_reviews") == 1).alias("single_guests")))
    earlier = Window.partitionBy("file_name").orderBy("month_id").rowsBetween(Window.unboundedPreceding, -1)
    mean = lambda stars, n: F.when(n > 0, stars / n)
    return months.select(
        "file_name", "month_id", "reviews", mean(F.col("_stars"), F.col("_rated")).alias("mean_stars"),
        mean(F.sum("_stars").over(earlier), F.sum("_rated").over(earlier)).alias("earlier_stars"), "copied", "single_guests")


def review_authenticity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signs of bought reviews per hotel and month; reviews without a rating row are left out."""
    return review_authenticity(review_scan(spark, data_dir), read_table(spark, data_dir, "review_ratings"))


# Reference SQL (DuckDB).
_REVIEWS_CTE = f"""
with scan as ({REVIEW_SCAN_SQL}), graded as ({KEYWORD_LABEL_SQL}), cleaned as ({CLEAN_TEXT_SQL}),
rows_ as (select distinct s.file_name, s.line_no, s.review_key, s.text, g.grade, c.clean
          from scan s join graded g using (file_name, line_no, review_key)
          join cleaned c using (file_name, line_no, review_key)),
reviews as (select * from (select *, row_number() over (partition by file_name, review_key, text order by line_no) as rn
                           from rows_) where rn = 1)
"""
HOTEL_QUALITY_JOB_SQL = _REVIEWS_CTE + """
select r.file_name, r.line_no, r.review_key, r.grade,
       (select avg(o.grade) from reviews o where o.file_name = r.file_name) as hotel_quality,
       (select avg(o.grade) from reviews o where o.file_name = r.file_name)
         - (select avg(o.grade) from reviews o where o.file_name = r.file_name
              and (o.line_no <> r.line_no or o.review_key <> r.review_key)) as contribution,
       (select count(distinct o.file_name) from reviews o where o.clean = r.clean) as text_hotels
from reviews r"""
REVIEW_AUTHENTICITY_JOB_SQL = _REVIEWS_CTE + """,
rated as (select r.file_name, r.review_key, r.clean, t.guest_id, t.review_time, t.stars,
                 strftime(t.review_time at time zone 'UTC', '%Y%m') as month_id
          from reviews r join (select distinct * from review_ratings) t using (file_name, review_key))
select m.file_name, m.month_id, count(*) as reviews, avg(m.stars) as mean_stars,
       (select avg(e.stars) from rated e where e.file_name = m.file_name and e.month_id < m.month_id) as earlier_stars,
       count(*) filter (where m.review_time > (select min(e.review_time) from rated e where e.clean = m.clean)) as copied,
       count(*) filter (where (select count(*) from rated e where e.guest_id = m.guest_id) = 1) as single_guests
from rated m group by m.file_name, m.month_id"""
