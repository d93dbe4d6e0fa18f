"""Source box deliveries and repairs, residents in boxes, hotel ratings: made-up rows and written outputs."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cellsight.operators.spatial import points_in_boxes
from cellsight.plans import boxes, hotels, renewals
from cellsight.sources import deliveries
from cellsight.sources.boxes import EDGES, source_box_validation

BOX = "xq_code string, east_longitude double, west_longitude double, north_latitude double, south_latitude double"


def test_points_in_boxes_of_all_sizes_equal_a_nested_loop(spark):
    draw = random.Random(8)
    inf, nan = float("inf"), float("nan")
    # a crowded cell, spread points, and points far away
    points = [(i, 30 + draw.random() * 1e-4, 110 + draw.random() * 1e-4) for i in range(3000)]
    points += [(i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(3000, 4000)]
    points += [(4000, 30.0, None), (4001, -1e200, 1e200), (4002, inf, 0.0)]
    sizes = [10 ** draw.uniform(-6, 2.5) for _ in range(60)]
    around = [draw.choice(points[:4000]) for _ in sizes]
    rows = [(f"b{i}", x + s * draw.random(), x - s * draw.random(), y + s, y - s / 9) for i, (s, (_, y, x)) in enumerate(zip(sizes, around))]
    rows += [("world", 180.0, -180.0, 90.0, -90.0), ("plane", inf, -inf, inf, -inf), ("nan", nan, 0.0, 90.0, 0.0),
             ("line", 111.0, 109.0, 30.0, 30.0), ("inside out", 109.0, 111.0, 31.0, 29.0), ("unknown", None, 0.0, 1.0, 0.0)]
    found = points_in_boxes(spark.createDataFrame(points, "id int, latitude double, longitude double"), spark.createDataFrame(rows, BOX))
    expected = [(c, i) for c, e, w, n, s in rows for i, y, x in points if None not in (e, x) and w < x < e and s < y < n]
    assert sorted((r["xq_code"], r["id"]) for r in found.collect()) == sorted(expected)
    assert points_in_boxes(found.select("id", "latitude", "longitude"), spark.createDataFrame([], BOX)).count() == 0


def test_delivered_files_come_back_whole(spark, sf0001, scratch):
    given = source_box_validation(spark, sf0001).select("xq_code", *EDGES)
    lines = [",".join(f'"{v}"' if i % 7 == 0 else str(v) for v in r) for i, r in enumerate(given.collect())]
    # made-up broken lines: too few and too many fields, a stray quote, text for an edge, no code
    broken = ["code,1,2,3", "code,1,2,3,4,5", 'co"de,1,2,3,4', "code,x,2,3,4", " ,1,2,3,4", 'a,"1,5",2,3,4']
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "boxes_202606.csv"), "w") as out:
        out.write("\n".join(broken[:3] + lines[:9] + ["", "  "] + broken[3:] + lines[9:]) + "\n")
    deliveries.read_delivery_files(spark, os.path.join(scratch, "in")).write.parquet(os.path.join(scratch, "box_deliveries.parquet"))
    got = deliveries.run_source_box_delivery_job(spark, scratch, os.path.join(scratch, "out"), dt.date(2026, 7, 8))
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(map(tuple, given.collect()))
    aside = spark.read.parquet(os.path.join(scratch, "out", "delivery_quarantine")).orderBy("line_no").collect()
    assert [r["line"] for r in aside] == broken and [r["line_no"] for r in aside] == [1, 2, 3, 15, 16, 17]
    # a file of the run's own month is not used yet
    assert deliveries.source_box_delivery_job(spark, scratch, dt.date(2026, 6, 8)).count() == 0


def test_hotel_quality_without_each_review(spark):
    # made-up reviews; line 9 repeats line 3, and the text of line 1 also stands under another hotel
    rows = [("h", 1, "a", "好"), ("h", 2, "b", "好 2"), ("h", 3, "c", "但是"), ("h", 9, "c", "但是"), ("other", 1, "x", "好?")]
    got = {(r["file_name"], r["line_no"]): (r["hotel_quality"], r["contribution"], r["text_hotels"]) for r in hotels.hotel_quality(
        spark.createDataFrame(rows, "file_name string, line_no int, review_key string, text string")).collect()}
    assert got == {("h", 1): (3.0, 0.5, 2), ("h", 2): (3.0, 0.5, 1), ("h", 3): (3.0, -1.0, 1), ("other", 1): (4.0, None, 2)}


def test_hotel_job_writes_hotels_and_broken_lines(spark, sf0001, scratch):
    written = hotels.run_hotel_quality_job(spark, sf0001, scratch, "20260708")
    assert spark.read.parquet(os.path.join(scratch, "hotel_quality")).count() == written.count() > 0
    assert spark.read.parquet(os.path.join(scratch, "review_quarantine")).count() > 0


def test_monthly_run_sets_incomplete_source_boxes_aside(spark, sf0001, scratch):
    boxes.run_community_box_monthly_job(spark, sf0001, scratch)
    aside = spark.read.parquet(os.path.join(scratch, "source_box_quarantine"))
    given = spark.read.parquet(os.path.join(sf0001, "source_boxes.parquet"))
    assert aside.filter(F.size("missing_edges") == 0).count() == 0
    assert aside.count() + source_box_validation(spark, sf0001).count() == given.count()


def test_renewal_chances_of_one_brand(spark):
    # made-up handsets: two replaced after 10 and 100 days, one in use for 5; and one of no brand
    rows = [(1, "u", None, True, 10), (2, "u", None, True, 100), (3, "v", None, False, 5), (4, "w", "x", False, 7)]
    got = renewals.renewal_chances(spark.createDataFrame(
        rows, "change_id long, user_id string, term_brand string, replaced boolean, used_days int"), 90)
    assert sorted((r["change_id"], r["p_renew"]) for r in got.collect()) == [(3, 0.5), (4, 0.0)]
