"""5G handset prospect recognition.

Handset users are cleaned (distinct rows, complete columns, known value grade),
recoded and standardised within their target class, flagged when they already
pay for a 5G package, and segmented into six K-means clusters. Each segment gets
its own model: a random forest on the 12 best ANOVA-F features (first variant),
or a logistic regression on the 11 features a larger forest ranks highest
(second variant). Reasons (six yes/no flags) and handset preferences (favourite
brands, price band) are joined to the predictions by user id.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.functions.hashing import in_share
from cellsight.operators.importance import forest_importances
from cellsight.operators.metrics import classification_report, confusion_counts
from cellsight.operators.models import assemble, class1_probability
from cellsight.operators.ranking import dense_codes
from cellsight.operators.scaling import standardize_by_class
from cellsight.operators.segments import kmeans_labels
from cellsight.operators.selection import anova_f, top_k_flags
from cellsight.session import materialize
from cellsight.sources.tables import read_table
from cellsight.sources.writers import write_dated

# Customer value grade codes and their integer codes 1..10.
VIP_CODES = {"VC1208": 1, "VC1603": 2, "VC0000": 3, "VC1607": 4, "VC160B": 5,
             "000": 6, "101": 7, "102": 8, "103": 9, "104": 10}

# Measures standardised within each target class.
ZSCORE_COLUMNS = ["age", "screen_size", "onnet_day_num", "avg_bill_fee", "gprs_down_flow", "sell_price"]

# The fifteen model features.
MODEL_FEATURES = ["age", "user_state", "sex", "onnet_day_num", "cust_type", "vip_code", "if_global",
                  "avg_bill_fee", "gprs_down_flow", "sell_price", "use_date", "term_model_code",
                  "suppt_double_card", "suppt_lte", "screen_size"]

PROSPECT_COLUMNS = ["user_id", "phone_no", "is_target", "age", "user_state", "sex", "onnet_day_num",
                    "cust_type", "vip_code", "if_global", "avg_bill_fee", "gprs_down_flow", "sell_price",
                    "use_date", "term_model_code", "suppt_double_card", "suppt_lte", "screen_size",
                    "if_5g_prod_pay"]

FLAG_COLUMNS = ["if_use_long", "if_flow_high", "if_value_high", "if_phone_price_high",
                "if_change_short", "if_deadline"]
PREFERENCE_COLUMNS = ["phone_brand1", "phone_brand2", "brand_price_interval"]
WIDE_COLUMNS = ["user_id", "phone_no", "label_pred", "label_prob_pred"] + FLAG_COLUMNS + PREFERENCE_COLUMNS


@dataclass(frozen=True)
class ReasonThresholds:
    """Thresholds of the six reason flags (days, MB, currency units)."""

    use_days: float = 365
    flow_mb: float = 10240
    bill: float = 100
    price: float = 3000
    change_days: float = 365


# Upper bounds of the price bands; the last band is open.
PRICE_BANDS = (1000, 2000, 3000, 4000)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "handset_users")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every handset user column, with the row count (one scan)."""
    users = _users(spark, data_dir)
    fields = users.schema.fields
    counts = users.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("type"),
                              F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.explode(rows).alias("_r"), "_rows").select(
        "_r.position", "_r.column_name", "_r.type", "_r.non_null", F.col("_rows").alias("rows"))


def dropna_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handset user rows with no null column and no NaN float; repeats kept."""
    return _users(spark, data_dir).dropna("any")


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing handset price filled from the user's nearest later record that has one.

    The window holds one user's handset records (ordered by start time, then id).
    """
    history = read_table(spark, data_dir, "terminal_history")
    later = (Window.partitionBy("user_id").orderBy("start_time", "change_id")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return history.select("change_id", "user_id", "sell_price",
                          F.first("sell_price", ignorenulls=True).over(later).alias("sell_price_filled"))


def vip_code(col):
    """Integer code 1..10 of a value grade code; other codes give null (exact match)."""
    mapping = F.create_map(*[x for k, v in VIP_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, col).cast("int")


def vip_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value grade codes recoded to 1..10; unknown, empty and null give null."""
    return _users(spark, data_dir).select("user_id", "vip_type", vip_code(F.col("vip_type")).alias("vip_code"))


def membership_flags(users: DataFrame, packages: DataFrame) -> DataFrame:
    """(user_id, if_5g_prod_pay) for every distinct user id of ``users``."""
    payers = packages.select("user_id").distinct().withColumn("_pays", F.lit(1))
    return (users.select("user_id").distinct().join(payers, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_pays"), F.lit(0)).alias("if_5g_prod_pay")))


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handset users flagged 1 when they appear in the 5G package orders."""
    return membership_flags(_users(spark, data_dir), read_table(spark, data_dir, "package_5g"))


def zscore_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six measures standardised within each target class (sample deviation)."""
    users = _users(spark, data_dir).distinct()
    scaled = standardize_by_class(users, ZSCORE_COLUMNS, "is_target", sample=True)
    return scaled.select("user_id", "is_target", *ZSCORE_COLUMNS)


def prospect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, recoded, class-wise standardised users with the 5G flag."""
    users = _users(spark, data_dir).distinct().dropna("any")
    coded = users.withColumn("vip_code", vip_code(F.col("vip_type"))).filter(F.col("vip_code").isNotNull())
    models = dense_codes(coded, "term_model", "term_model_code")
    with_model = coded.join(models, "term_model", "left")
    scaled = standardize_by_class(with_model, ZSCORE_COLUMNS, "is_target", sample=True)
    flags = membership_flags(scaled, read_table(spark, data_dir, "package_5g"))
    return scaled.join(flags, "user_id", "left").select(*PROSPECT_COLUMNS)


def prospect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready prospect rows (see ``prospect_rows``)."""
    return prospect_rows(spark, data_dir)


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA F score of each of the fifteen features against the target, 12 best marked."""
    scores = anova_f(materialize(prospect_rows(spark, data_dir)), MODEL_FEATURES, "is_target")
    return top_k_flags(scores, 12)


def segments_of(rows: DataFrame, seed: int) -> DataFrame:
    return kmeans_labels(rows, ["user_id"], MODEL_FEATURES, k=6, seed=seed, starts=8, max_iter=100, tol=1e-3)


def kmeans_segments(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Six K-means segments over the fifteen features, best of eight starts."""
    return segments_of(prospect_rows(spark, data_dir), seed)


def reason_flags_of(users: DataFrame, history: DataFrame, expiry: DataFrame,
                    t: ReasonThresholds = ReasonThresholds()) -> DataFrame:
    """Six 0/1 reasons per distinct user id; a flag is 0 when its inputs are null."""
    def flag(cond):
        return F.max(F.coalesce(cond, F.lit(False)).cast("int"))

    base = users.groupBy("user_id").agg(
        flag(F.col("use_date") > t.use_days).alias("if_use_long"),
        flag(F.col("gprs_down_flow") > t.flow_mb).alias("if_flow_high"),
        flag(F.col("avg_bill_fee") > t.bill).alias("if_value_high"),
        flag(F.col("sell_price") > t.price).alias("if_phone_price_high"),
        F.first("phone_no", ignorenulls=True).alias("_phone"))

    # Gap between a user's two latest handset starts, by two aggregates (no per-user sort):
    # the latest start, then how many records share it and the latest one before it.
    latest = history.groupBy("user_id").agg(F.max("start_time").alias("_m1"))
    second = (history.join(latest, "user_id").groupBy("user_id").agg(
        F.count_if(F.col("start_time") == F.col("_m1")).alias("_at_max"),
        F.first("_m1").alias("_m1"),
        F.max(F.when(F.col("start_time") < F.col("_m1"), F.col("start_time"))).alias("_m2")))
    gap_days = F.when(F.col("_at_max") >= 2, F.lit(0.0)).otherwise(
        (F.unix_micros(F.col("_m1")) - F.unix_micros(F.col("_m2"))) / 86_400_000_000.0)
    change = second.select("user_id", F.coalesce(gap_days < t.change_days, F.lit(False)).cast("int")
                           .alias("if_change_short"))

    ending = (expiry.filter(F.col("exp_month").between(1, 3) & F.col("acc_nbr").isNotNull())
              .select(F.col("acc_nbr").alias("_phone")).distinct().withColumn("if_deadline", F.lit(1)))
    return (base.join(change, "user_id", "left").join(ending, "_phone", "left")
            .select("user_id", "if_use_long", "if_flow_high", "if_value_high", "if_phone_price_high",
                    F.coalesce("if_change_short", F.lit(0)).alias("if_change_short"),
                    F.coalesce("if_deadline", F.lit(0)).alias("if_deadline")))


def reason_flags(spark: SparkSession, data_dir: str, thresholds: ReasonThresholds = ReasonThresholds()) -> DataFrame:
    """Six yes/no reasons per handset user."""
    return reason_flags_of(_users(spark, data_dir), read_table(spark, data_dir, "terminal_history"),
                           read_table(spark, data_dir, "contract_expiry"), thresholds)


def price_band(mean_price, bounds=PRICE_BANDS):
    """Label of the price band of a mean handset price."""
    chain, low = None, 0
    for b in bounds:
        label = f"{low}-{b - 1}"
        chain = F.when(mean_price < b, label) if chain is None else chain.when(mean_price < b, label)
        low = b
    return F.when(mean_price.isNull(), F.lit(None)).otherwise(chain.otherwise(f"{bounds[-1]}+"))


def handset_preference_of(history: DataFrame, bounds=PRICE_BANDS) -> DataFrame:
    """Favourite and second brand by record count (ties by name) and the price band."""
    brand_counts = (history.filter(F.col("term_brand").isNotNull())
                    .groupBy("user_id", "term_brand").agg(F.count(F.lit(1)).alias("_n")))
    order = Window.partitionBy("user_id").orderBy(F.desc("_n"), F.asc("term_brand"))
    ranked = brand_counts.select("user_id", "term_brand", F.row_number().over(order).alias("_rank"))
    brands = ranked.filter(F.col("_rank") <= 2).groupBy("user_id").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("term_brand"))).alias("phone_brand1"),
        F.max(F.when(F.col("_rank") == 2, F.col("term_brand"))).alias("phone_brand2"))
    prices = history.groupBy("user_id").agg(F.avg("sell_price").alias("_mean_price"))
    return (prices.join(brands, "user_id", "left")
            .select("user_id", "phone_brand1", "phone_brand2",
                    price_band(F.col("_mean_price"), bounds).alias("brand_price_interval")))


def handset_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite brands and price band per user of the handset history."""
    return handset_preference_of(read_table(spark, data_dir, "terminal_history"))


@dataclass
class ProspectRun:
    """Segmentation, per-segment models and the wide result of one run."""

    spark: SparkSession
    data_dir: str
    variant: str = "forest"
    seed: int = defaults.DEFAULT_SEED
    thresholds: ReasonThresholds = ReasonThresholds()
    parallelism: int = 6

    @cached_property
    def rows(self) -> DataFrame:
        return materialize(prospect_rows(self.spark, self.data_dir))

    @cached_property
    def segmented(self) -> DataFrame:
        labels = segments_of(self.rows, self.seed)
        data = self.rows.join(labels, "user_id").withColumn(
            "is_train", in_share(F.col("user_id"), seed=self.seed, share=0.7))
        return materialize(data)

    @cached_property
    def clusters(self) -> list[int]:
        return sorted(r[0] for r in self.segmented.select("cluster_label").distinct().collect())

    @cached_property
    def anova_selection(self) -> dict[int, list[str]]:
        scores = top_k_flags(anova_f(self.segmented, MODEL_FEATURES, "is_target", ["cluster_label"]),
                             12, ["cluster_label"])
        chosen: dict[int, list[str]] = {}
        for r in scores.filter("selected").collect():
            chosen.setdefault(r["cluster_label"], []).append(r["feature"])
        return {k: [f for f in MODEL_FEATURES if f in v] for k, v in chosen.items()}

    @cached_property
    def importances(self) -> dict[int, list[tuple[str, float]]]:
        """The 11 most important features of each segment by a forest of 150 trees of depth 15."""
        found = forest_importances(self.segmented.filter("is_train"), "cluster_label", "is_target", MODEL_FEATURES,
                                   trees=150, max_depth=15, seed=self.seed).collect()
        return {c: sorted(((r["feature"], r["importance"]) for r in found if r["cluster_label"] == c),
                          key=lambda p: (-p[1], p[0]))[:11] for c in self.clusters}

    def importance_frame(self) -> DataFrame:
        rows = [(c, i + 1, f, float(v)) for c, ranked in self.importances.items()
                for i, (f, v) in enumerate(ranked)]
        return self.spark.createDataFrame(
            rows, "cluster_label int, feature_rank int, feature string, importance double")

    @cached_property
    def chosen_features(self) -> dict[int, list[str]]:
        """The features that each segment's model looks at."""
        if self.variant == "forest":
            return {c: self.anova_selection.get(c, MODEL_FEATURES) for c in self.clusters}
        return {c: [f for f, _ in self.importances[c]] for c in self.clusters}

    def _fit_cluster(self, cluster: int, features: list[str]) -> PipelineModel:
        train = self.segmented.filter((F.col("cluster_label") == cluster) & F.col("is_train"))
        if self.variant == "forest":
            estimator = RandomForestClassifier(labelCol="is_target", featuresCol="features",
                                               numTrees=100, maxDepth=10, seed=self.seed)
        else:
            estimator = LogisticRegression(labelCol="is_target", featuresCol="features",
                                           regParam=1.0 / (10.0 * max(train.count(), 1)), elasticNetParam=0.0,
                                           tol=0.01, maxIter=100, standardization=False)
        return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), estimator]).fit(train)

    @cached_property
    def models(self) -> dict[int, PipelineModel]:
        """Each segment's model behind the choice of its features, so that a saved one can be applied as it is."""
        # Chosen before the threads start: a cached property has no lock, so each thread would do it anew.
        chosen = self.chosen_features
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            return dict(zip(chosen, pool.map(self._fit_cluster, chosen, chosen.values())))

    @cached_property
    def predictions(self) -> DataFrame:
        parts = []
        for cluster, model in self.models.items():
            pred = model.transform(self.segmented.filter(F.col("cluster_label") == cluster))
            parts.append(pred.select("user_id", "phone_no", "cluster_label", "is_train", "is_target",
                                     F.col("prediction").cast("int").alias("label_pred"),
                                     class1_probability(pred).alias("label_prob_pred")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return materialize(out)

    def holdout_report(self) -> DataFrame:
        test = self.predictions.filter(~F.col("is_train")).select(
            "cluster_label", F.col("is_target").alias("label"), F.col("label_pred").alias("prediction"))
        return classification_report(confusion_counts(test, ["cluster_label"]), ["cluster_label"])

    def segment_report(self) -> DataFrame:
        """Hold-out report per segment with the segment's majority-class share beside it."""
        test = self.predictions.filter(~F.col("is_train"))
        majority = test.groupBy("cluster_label").agg(
            (F.greatest(F.count_if(F.col("is_target") == 1), F.count_if(F.col("is_target") != 1))
             / F.count(F.lit(1))).alias("majority_share"))
        return self.holdout_report().join(majority, "cluster_label")

    def wide_result(self) -> DataFrame:
        users = _users(self.spark, self.data_dir)
        flags = reason_flags_of(users, read_table(self.spark, self.data_dir, "terminal_history"),
                                read_table(self.spark, self.data_dir, "contract_expiry"), self.thresholds)
        prefs = handset_preference(self.spark, self.data_dir)
        preds = self.predictions.select("user_id", "phone_no", "label_pred", "label_prob_pred")
        return preds.join(flags, "user_id", "left").join(prefs, "user_id", "left").select(*WIDE_COLUMNS)


def prospect_segment_report(spark: SparkSession, data_dir: str, variant: str = "forest",
                            seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Per segment: hold-out precision, recall, F1, support, accuracy and counts of its model.

    ``majority_share`` beside each segment is the accuracy of always guessing its
    larger class, the floor a useful model should stay above month by month.
    """
    return ProspectRun(spark, data_dir, variant, seed).segment_report()


def rf_topk_features(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Per segment, the 11 most important features of a 150-tree random forest."""
    return ProspectRun(spark, data_dir, "logistic", seed).importance_frame()


def prospect_wide_result(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Prediction, six reasons and three preferences per prospect user (forest variant)."""
    return ProspectRun(spark, data_dir, "forest", seed).wide_result()


def prospect_forest_job(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """First variant: per segment, 12 ANOVA-F features and a 100-tree forest."""
    return ProspectRun(spark, data_dir, "forest", seed).wide_result()


def prospect_logistic_job(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Second variant: per segment, 11 forest-ranked features and a logistic regression (C = 10)."""
    return ProspectRun(spark, data_dir, "logistic", seed).wide_result()


def run_prospect_job(spark: SparkSession, data_dir: str, out_dir: str, variant: str = "forest",
                     asof: dt.date = defaults.DEFAULT_ASOF, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Run one variant and write its outputs dated by the run.

    Writes the per-segment hold-out report, one saved model per segment and run
    date, the predictions, flags, preferences and the wide result.
    """
    run = ProspectRun(spark, data_dir, variant, seed)
    stamp = asof.strftime("%Y%m%d")
    base = os.path.join(out_dir, f"prospects_{variant}")
    write_dated(run.holdout_report(), os.path.join(base, "holdout_report"), stamp)
    for cluster, model in run.models.items():
        model.write().overwrite().save(os.path.join(base, "models", f"cluster{cluster}_{stamp}"))
    wide = materialize(run.wide_result())
    write_dated(run.predictions, os.path.join(base, "predictions"), stamp)
    write_dated(wide.select("user_id", *FLAG_COLUMNS), os.path.join(base, "reason_flags"), stamp)
    write_dated(wide.select("user_id", *PREFERENCE_COLUMNS), os.path.join(base, "preferences"), stamp)
    write_dated(wide, os.path.join(base, "wide_result"), stamp)
    return wide



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries with exact answers (default thresholds
# and price bands).
# ---------------------------------------------------------------------------

def _column_profile_sql() -> str:
    from cellsight.sources.tables import SCHEMAS
    parts = [f"select {i + 1} as position, '{f.name}' as column_name, '{f.dataType.simpleString()}' as type, "
             f"count({f.name}) as non_null, count(*) as rows from handset_users"
             for i, f in enumerate(SCHEMAS["handset_users"].fields)]
    return "\nunion all\n".join(parts)


_USER_COLUMNS = ["user_id", "phone_no", "month_id", "age", "user_state", "sex", "onnet_day_num", "cust_type",
                 "vip_type", "if_global", "avg_bill_fee", "gprs_down_flow", "sell_price", "use_date",
                 "term_brand_id", "term_brand", "term_model", "suppt_double_card", "suppt_lte", "screen_size",
                 "is_target"]
_DOUBLE_COLUMNS = ["age", "onnet_day_num", "avg_bill_fee", "gprs_down_flow", "sell_price", "use_date", "screen_size"]
_COMPLETE = " and ".join([f"{c} is not null" for c in _USER_COLUMNS] + [f"not isnan({c})" for c in _DOUBLE_COLUMNS])
_VIP_CASE = "case vip_type " + " ".join(f"when '{k}' then {v}" for k, v in VIP_CODES.items()) + " end"


def _z(c: str) -> str:
    return (f"case when stddev_samp({c}) over (partition by is_target) <> 0 "
            f"then ({c} - avg({c}) over (partition by is_target)) / stddev_samp({c}) over (partition by is_target) end")


COLUMN_PROFILE_SQL = _column_profile_sql()

DROPNA_ANY_SQL = f"select * from handset_users where {_COMPLETE}"

BACKFILL_SQL = """
select change_id, user_id, sell_price,
       coalesce(sell_price, (select t.sell_price from terminal_history t
                             where t.user_id = h.user_id and t.sell_price is not null
                               and (t.start_time > h.start_time
                                    or (t.start_time = h.start_time and t.change_id > h.change_id))
                             order by t.start_time, t.change_id limit 1)) as sell_price_filled
from terminal_history h"""

VIP_RECODE_SQL = f"select user_id, vip_type, cast({_VIP_CASE} as integer) as vip_code from handset_users"

MEMBERSHIP_FLAG_SQL = """
select u.user_id, case when exists (select 1 from package_5g p where p.user_id = u.user_id) then 1 else 0 end
       as if_5g_prod_pay
from (select distinct user_id from handset_users) u"""

ZSCORE_BY_CLASS_SQL = "select user_id, is_target, " + ", ".join(
    f"{_z(c)} as {c}" for c in ZSCORE_COLUMNS) + " from (select distinct * from handset_users)"

_PROSPECT_CTE = f"""
with kept as (
  select *, cast({_VIP_CASE} as integer) as vip_code
  from (select distinct * from handset_users) where {_COMPLETE} and {_VIP_CASE} is not null
),
coded as (
  select k.*, m.term_model_code from kept k join (
    select term_model, cast(row_number() over (order by term_model) as integer) as term_model_code
    from (select distinct term_model from kept)) m using (term_model)
),
prospect as (
  select user_id, phone_no, is_target, {_z('age')} as age, user_state, sex, {_z('onnet_day_num')} as onnet_day_num,
         cust_type, vip_code, if_global, {_z('avg_bill_fee')} as avg_bill_fee,
         {_z('gprs_down_flow')} as gprs_down_flow, {_z('sell_price')} as sell_price, use_date, term_model_code,
         suppt_double_card, suppt_lte, {_z('screen_size')} as screen_size,
         case when user_id in (select user_id from package_5g) then 1 else 0 end as if_5g_prod_pay
  from coded
)
"""

PROSPECT_FEATURES_SQL = _PROSPECT_CTE + "select * from prospect"


def _anova_sql() -> str:
    parts = []
    for f in MODEL_FEATURES:
        parts.append(f"""
select '{f}' as feature,
  (select case when count(distinct is_target) >= 2 and sum(w) > 0 then
            (sum(b) / (count(distinct is_target) - 1)) / (sum(w) / (sum(n) - count(distinct is_target))) end
   from (select is_target, count(x) as n,
                count(x) * power(avg(x) - (select avg({f}) from prospect where {f} is not null), 2) as b,
                sum(power(x - (select avg(p2.{f}) from prospect p2 where p2.is_target = g.is_target), 2)) as w
         from (select is_target, {f} as x from prospect where {f} is not null) g group by is_target)) as f_score""")
    scores = "\nunion all\n".join(parts)
    return (_PROSPECT_CTE + f", scores as ({scores})\nselect feature, f_score, "
            "row_number() over (order by round(f_score, 9) desc nulls last, feature) <= 12 as selected from scores")


ANOVA_F_SCORES_SQL = _anova_sql()

REASON_FLAGS_SQL = """
with u as (
  select user_id,
         max(case when use_date > 365 then 1 else 0 end) as if_use_long,
         max(case when gprs_down_flow > 10240 then 1 else 0 end) as if_flow_high,
         max(case when avg_bill_fee > 100 then 1 else 0 end) as if_value_high,
         max(case when sell_price > 3000 then 1 else 0 end) as if_phone_price_high,
         min(phone_no) as phone_no
  from handset_users group by user_id
),
latest as (
  select user_id, start_time, row_number() over (partition by user_id order by start_time desc) as rn
  from terminal_history
),
gaps as (
  select a.user_id, epoch(a.start_time) - epoch(b.start_time) as gap
  from latest a join latest b on a.user_id = b.user_id and a.rn = 1 and b.rn = 2
)
select u.user_id, if_use_long, if_flow_high, if_value_high, if_phone_price_high,
       case when g.gap < 365 * 86400 then 1 else 0 end as if_change_short,
       case when exists (select 1 from contract_expiry c where c.acc_nbr = u.phone_no
                         and c.exp_month between 1 and 3) then 1 else 0 end as if_deadline
from u left join gaps g using (user_id)"""

HANDSET_PREFERENCE_SQL = """
with counts as (
  select user_id, term_brand, count(*) as n from terminal_history where term_brand is not null group by 1, 2
),
ranked as (
  select *, row_number() over (partition by user_id order by n desc, term_brand) as rk from counts
),
prices as (select user_id, avg(sell_price) as p from terminal_history group by 1)
select p.user_id,
       (select term_brand from ranked r where r.user_id = p.user_id and rk = 1) as phone_brand1,
       (select term_brand from ranked r where r.user_id = p.user_id and rk = 2) as phone_brand2,
       case when p.p is null then null when p.p < 1000 then '0-999' when p.p < 2000 then '1000-1999'
            when p.p < 3000 then '2000-2999' when p.p < 4000 then '3000-3999' else '4000+' end
         as brand_price_interval
from prices p"""
