"""Staging of position files by the master stream."""

import datetime as dt
import os

from cellsight.sources.tables import SCHEMAS
from cellsight.streaming import master_stream
from cellsight.streaming.master_stream import MasterStream


def test_waiting_files_are_staged_together_and_batch_sizes_do_not_matter(spark, scratch, monkeypatch):
    monkeypatch.setattr(MasterStream, "process_ready_months", lambda self, stream_ended: [])
    rows = [(f"u{i}", f"XQ{i % 3}", f"20260{4 + i % 2}", f"{30 + i / 10}", "110.5", dt.datetime(2026, 6, 1, i)) for i in range(12)]
    folder = os.path.join(scratch, "files")
    spark.createDataFrame(rows, SCHEMAS["night_positions"]).repartition(4).write.parquet(folder)
    staged = {}
    for name, options in (("together", {}), ("single", {"max_files_per_trigger": 1})):
        stream = MasterStream(spark, scratch, os.path.join(scratch, name), source_path=folder)
        stream.run(**options)
        staged[name] = stream.staged_rows()
    assert staged["together"].select("batch_id").distinct().count() == 1
    assert staged["single"].select("batch_id").distinct().count() > 1
    together, single = (sorted(map(tuple, df.drop("batch_id").select("user_id", "xq_code", "month_id").collect())) for df in staged.values())
    assert together == single == sorted(r[:3] for r in rows)


def test_complete_months_are_found_in_one_pass_over_the_staged_rows(spark, scratch, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    # A row without a month moves the newest load time on, a row without a load time does not.
    days = [("202601", (2026, 2, 1)), ("202604", (2026, 5, 9)), ("202604", None), ("202607", (2026, 8, 2)), (None, (2026, 8, 15))]
    rows = [("u", "XQ1", month, "30.1", "110.5", day and dt.datetime(*day)) for month, day in days]
    schema = SCHEMAS["night_positions"]
    staged = spark.createDataFrame(spark.createDataFrame(rows, schema).rdd.map(counted), schema)
    monkeypatch.setattr(MasterStream, "staged_rows", lambda self: staged)
    monkeypatch.setattr(master_stream, "run_community_box_monthly_job", lambda *args, **params: None)
    stream = MasterStream(spark, scratch, os.path.join(scratch, "state"))
    assert stream.process_ready_months(stream_ended=False) == ["202601", "202604"]
    assert read.value == len(rows)
    assert stream.process_ready_months(stream_ended=True) == ["202607"]
