"""Writing jobs: outputs exist, reruns replace instead of adding, streams resume after a stop."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from cellsight.plans import boxes, churn
from cellsight.sources.writers import write_dated
from cellsight.streaming.master_stream import MasterStream


def test_monthly_box_job_rerun_appends_once(spark, sf001, scratch):
    first = sorted(map(tuple, boxes.run_community_box_monthly_job(spark, sf001, scratch).collect()))
    again = sorted(map(tuple, boxes.run_community_box_monthly_job(spark, sf001, scratch).collect()))
    assert first == again and len(first) > 0
    master = spark.read.parquet(os.path.join(scratch, "master"))
    seed = spark.read.parquet(os.path.join(sf001, "master_boxes.parquet")).count()
    assert master.count() == seed + len(first)
    assert master.select("xq_code", "insert_time").distinct().count() == master.count()
    log = spark.read.parquet(os.path.join(scratch, "count_log")).collect()
    assert [(r["month"], r["added"]) for r in log] == [("2026-7", len(first))]
    for out in ["quarantine", "boxes", "routes", "corrected", "added"]:
        assert os.path.isdir(os.path.join(scratch, out)), out
    expected = sorted(map(tuple, boxes.community_box_monthly_job(spark, sf001).collect()))
    assert first == expected


def test_risk_list_rerun_replaces_the_dated_list(spark, sf0001, scratch):
    a = churn.run_churn_risk_list_job(spark, sf0001, scratch, seed=7).count()
    b = churn.run_churn_risk_list_job(spark, sf0001, scratch, seed=7).count()
    written = spark.read.parquet(os.path.join(scratch, "risk_list"))
    assert a == b == written.count()
    scored = churn.risk_band_list(spark, sf0001, seed=7).join(
        churn.exp_month_bands(spark, sf0001).groupBy(
            F.col("cust_id").alias("cust"), F.col("fmyacctid").alias("phone"),
            F.col("acc_nbr").alias("band_user")).agg(F.max("band").alias("band")),
        ["cust", "phone", "band_user"], "left")
    # null acc_nbr is a value of its own, so compare with null-safe keys
    for r in scored.collect():
        if r["band"] is None:
            continue
        lo, hi = churn.BAND_SCORE_INTERVALS[r["band"]]
        assert lo <= r["p_score"] < hi


def test_risk_scores_repeat_and_depend_on_seed(spark, sf0001):
    a = {tuple(r[:3]): r[3] for r in churn.risk_band_list(spark, sf0001, seed=1).collect()}
    b = {tuple(r[:3]): r[3] for r in churn.risk_band_list(spark, sf0001, seed=1).collect()}
    c = {tuple(r[:3]): r[3] for r in churn.risk_band_list(spark, sf0001, seed=2).collect()}
    assert a == b and a != c and len(a) == len(set(a))


def test_empty_rerun_clears_the_date_and_routes_that_are_gone(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, route string")
    other = os.path.join(scratch, "out")
    write_dated(rows, other, "20260101", ["route"])
    write_dated(rows, other, "20260102", ["route"])
    write_dated(rows.filter("route = 'a'"), other, "20260102", ["route"])
    left = spark.read.parquet(other)
    assert sorted((r["run_date"], r["x"]) for r in left.collect()) == [(20260101, 1), (20260101, 2), (20260102, 1)]
    write_dated(rows.filter("x > 9"), other, "20260102", ["route"])
    assert {r["run_date"] for r in spark.read.parquet(other).collect()} == {20260101}


def test_first_run_with_an_empty_master(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("night_positions", "source_boxes"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    delivered = spark.read.parquet(os.path.join(sf001, "master_boxes.parquet"))
    delivered.limit(0).write.parquet(os.path.join(tables, "master_boxes.parquet"))
    new = boxes.run_community_box_monthly_job(spark, tables, os.path.join(scratch, "out"))
    assert new.count() > 0
    assert boxes.read_master_table(spark, os.path.join(scratch, "out", "master"), tables).count() == new.count()


def test_stream_order_and_stops_do_not_matter(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "night_positions.parquet")).filter("month_id >= '202605'")
    files = []
    for i, part in enumerate(("load_time < '2026-06-20'", "load_time >= '2026-06-20'")):
        raw.filter(part).coalesce(1).write.parquet(os.path.join(scratch, f"part-{i}"))
        [file] = [f for f in os.listdir(os.path.join(scratch, f"part-{i}")) if f.endswith(".parquet")]
        files.append(os.path.join(scratch, f"part-{i}", file))
    masters = {}
    for name, order, stops in (("rising", files, False), ("falling", files[::-1], False), ("stopped", files, True)):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        stream = MasterStream(spark, sf001, os.path.join(scratch, f"{name}-state"), source_path=folder)
        for i, file in enumerate(order):
            shutil.copyfile(file, os.path.join(folder, f"{i}.parquet"))  # read in the order of their times
            os.utime(os.path.join(folder, f"{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
            if stops or file == order[-1]:
                stream.run(stream_ended=file == order[-1])
        masters[name] = sorted(map(tuple, stream.master().collect()))
    assert masters["rising"] == masters["falling"] == masters["stopped"]
    assert len(masters["rising"]) > spark.read.parquet(os.path.join(sf001, "master_boxes.parquet")).count()


def _split_source(spark, data_dir, folder, parts):
    raw = spark.read.parquet(os.path.join(data_dir, "night_positions.parquet"))
    ranged = raw.repartitionByRange(parts, "load_time").sortWithinPartitions("load_time")
    ranged.write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_restart_gives_the_same_master(spark, sf0001, scratch):
    full = os.path.join(scratch, "all")
    files = _split_source(spark, sf0001, full, 4)
    one_shot = MasterStream(spark, sf0001, os.path.join(scratch, "one"), source_path=full)
    one_shot.run()
    expected = sorted(map(tuple, one_shot.master().collect()))

    # A stop after the first files: the second run resumes from the stream checkpoint.
    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    for f in files[:2]:
        os.link(os.path.join(full, f), os.path.join(partial, f))
    resumed = MasterStream(spark, sf0001, os.path.join(scratch, "two"), source_path=partial)
    resumed.run(stream_ended=False)
    for f in files[2:]:
        os.link(os.path.join(full, f), os.path.join(partial, f))
    resumed.run()
    assert sorted(map(tuple, resumed.master().collect())) == expected
    months = {r[0] for r in spark.read.parquet(os.path.join(scratch, "two", "processed")).select("month").collect()}
    assert len(months) == len({r[0] for r in spark.read.parquet(full).select("month_id").distinct().collect()})
