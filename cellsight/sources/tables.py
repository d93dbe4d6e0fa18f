"""Fixed schemas of the operator's tables and a reader that enforces them.

Ids are text as the warehouse delivers them; months are ``yyyyMM`` text;
timestamps are instants (UTC). Reading with an explicit schema keeps the
column types stable whatever files arrive, and lets Parquet prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "night_positions": _schema(
        ("user_id", S), ("xq_code", S), ("month_id", S),
        ("pre_night_latitude", S), ("pre_night_longitude", S), ("load_time", TS)),
    "source_boxes": _schema(
        ("xq_code", S), ("east_longitude", D), ("west_longitude", D),
        ("north_latitude", D), ("south_latitude", D)),
    "master_boxes": _schema(
        ("xq_code", S), ("east_longitude", D), ("west_longitude", D),
        ("north_latitude", D), ("south_latitude", D), ("insert_time", TS)),
    "broadband_lines": _schema(
        ("brand_id", S), ("month_id", S), ("net_day1", D), ("net_day2", D),
        ("flow_rate", D), ("net_day_rate", D), ("flow_avg_rate", D),
        ("sqrt_flow1", D), ("sqrt_flow2", D), ("sqrt_flow_avg1", D),
        ("sqrt_flow_avg2", D), ("on_net_dur", D), ("if_loss", I)),
    "contract_expiry": _schema(
        ("cust_id", S), ("fmyacctid", S), ("acc_nbr", S), ("exp_month", I)),
    "handset_users": _schema(
        ("user_id", S), ("phone_no", S), ("month_id", S), ("age", D),
        ("user_state", I), ("sex", I), ("onnet_day_num", D), ("cust_type", I),
        ("vip_type", S), ("if_global", I), ("avg_bill_fee", D),
        ("gprs_down_flow", D), ("sell_price", D), ("use_date", D),
        ("term_brand_id", S), ("term_brand", S), ("term_model", S),
        ("suppt_double_card", I), ("suppt_lte", I), ("screen_size", D),
        ("is_target", I)),
    "package_5g": _schema(("user_id", S), ("package_code", S), ("order_time", TS)),
    "terminal_history": _schema(
        ("change_id", L), ("user_id", S), ("imei", S), ("term_brand", S),
        ("term_model", S), ("sell_price", D), ("start_time", TS), ("end_time", TS)),
    "review_lines": _schema(("file_name", S), ("line_no", I), ("line", S)),
    "review_ratings": _schema(("file_name", S), ("review_key", S), ("guest_id", S), ("review_time", TS), ("stars", I)),
    "box_deliveries": _schema(("file_name", S), ("line_no", I), ("month_id", S), ("line", S)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table below a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
