"""Jobs over the master and feature tables: profiles, imputation, target, rates, lags, grids, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.energy import price_proxy as price_expr
from ..functions.energy import utilization_rate
from ..operators.series import (
    add_lags, chronological_split as split_rows, forward_backward_fill, impute_group_mean, preview, regular_grid,
)
from ..functions.calendar import hour_floor
from ..operators.stats import approx_quantiles
from ..operators.stats import table_profile as profile_table
from ..plans import features as FE
from ..plans.master import KEYS, measure_columns
from ..sources.feeds import read_table, replace_table
from ..session import cut_lineage, fresh_path
from . import common


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_table(common.master(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per master column before and after group-mean imputation (columns with any).

    Original and imputed values sit side by side in one projection, so both
    counts come from a single aggregation.
    """
    master = common.master(spark, data_dir)
    names = master.columns
    measures = set(measure_columns(master))
    w = Window.partitionBy(*KEYS, "month", "weekday", "hour")
    side = master.select(*[F.col(c) for c in names], *[
        (F.coalesce(F.col(c), F.avg(c).over(w)) if c in measures else F.col(c)).alias(f"after__{c}")
        for c in names
    ])
    counts = side.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in names],
                      *[F.count_if(F.col(f"`after__{c}`").isNull()).alias(f"after__{c}") for c in names])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing_before"),
                      F.col(f"`after__{c}`").alias("missing_after")) for c in names]
    return counts.select(F.inline(F.array(*items))).where("missing_before > 0")


def impute_group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    master = common.master(spark, data_dir)
    return impute_group_mean(master, measure_columns(master))


def price_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    m = common.master(spark, data_dir)
    return m.select(*KEYS, "timestamp", price_expr(F.col("avg_systemimbalance"), F.col("avg_positive_price"),
                                                   F.col("avg_negative_price")).alias("price_proxy"))


def _rates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FE.Geography]:
    geo = common.geography(spark, data_dir)
    m = common.master(spark, data_dir)
    cols = set(m.columns)

    def c(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("double")

    rates = [utilization_rate(c(f"area_{n}_pv_production"), c(f"area_{n}_pv_capacity"))
             .alias(f"area_{n}_pv_utilization_rate") for n in geo.solar_names]
    rates += [utilization_rate(c(f"area_{n}_wind_production"), c(f"area_{n}_wind_capacity"))
              .alias(f"area_{n}_wind_utilization_rate") for n in geo.wind_names]
    return m.select(*KEYS, "timestamp", *rates), geo


def utilization_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir)[0]


def covariate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    rates, geo = _rates(spark, data_dir)
    lagged = add_lags(rates, geo.rate_columns)
    return lagged.select(*KEYS, "timestamp", *FE.rate_lag_columns(geo))


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = add_lags(price_proxy(spark, data_dir), [FE.TARGET])
    return lagged.select(*KEYS, "timestamp", *FE.target_lag_columns())


def regular_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = regular_grid(common.features(spark, data_dir))
    return grid.select(*KEYS, "timestamp", "is_filled", FE.TARGET)


def forward_backward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = regular_grid(common.features(spark, data_dir).select(*KEYS, "timestamp", FE.TARGET))
    filled = forward_backward_fill(grid, [FE.TARGET])
    return filled.select(*KEYS, "timestamp", F.col(FE.TARGET).alias("filled_price"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_rows(common.training_set(spark, data_dir))
    return split.select(*KEYS, "timestamp", F.col("row_number").cast("bigint"), "split")


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = preview(common.features(spark, data_dir), 5)
    return rows.select(*KEYS, F.col("row_number").cast("int"), "timestamp", FE.TARGET, "avg_load")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows in, rows with every model feature and the target present, and rows dropped."""
    geo = common.geography(spark, data_dir)
    feats = common.features(spark, data_dir, geo)
    needed = [*FE.model_features(geo), FE.TARGET]
    complete = F.lit(True)
    for c in needed:
        complete = complete & (F.col(c).isNotNull() if c in feats.columns else F.lit(False))
    return feats.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(complete).alias("rows_kept"),
    ).withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which wanted model features the feature table has, their positions and groups.

    Only the schema is consulted; the rows come from the feature table's own
    column list, so nothing is computed over the data.
    """
    geo = common.geography(spark, data_dir)
    feats = common.features(spark, data_dir, geo)
    rows = FE.feature_groups(feats.columns, FE.wanted_features(geo))
    return spark.createDataFrame(
        rows, "feature string, present boolean, position int, group string")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = common.geography(spark, data_dir)
    train = common.training_set(spark, data_dir, geo)
    names = FE.model_features(geo)
    return train.select(*KEYS, "timestamp", F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                        F.col(FE.TARGET).alias("label"))


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.sequences import sequence_samples as cut

    return cut(common.training_set(spark, data_dir))


def feature_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as a snapshot partitioned by year and month (twice: the second
    replaces the first), read it back, and compare counts and a multiset checksum per partition."""
    feats = cut_lineage(common.features(spark, data_dir))
    target = fresh_path(spark, "feature_snapshot")
    replace_table(feats, target, ("year", "month"))
    replace_table(feats, target, ("year", "month"))
    back = spark.read.schema(feats.schema).parquet(target).select(*feats.columns)
    cols = feats.columns

    def summary(df: DataFrame, tag: str) -> DataFrame:
        h = F.xxhash64(*[F.col(c) for c in cols])
        return df.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias(f"rows_{tag}"),
            F.sum(h.cast("decimal(38,0)")).alias(f"_sum_{tag}"),
            F.sum((h % 1000003).cast("decimal(38,0)") * (h % 999983).cast("decimal(38,0)")).alias(f"_sq_{tag}"),
        )

    a, b = summary(feats, "written"), summary(back, "read")
    j = a.join(b, ["year", "month"], "full")
    return j.select(
        "year", "month", F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        ((F.col("_sum_written") == F.col("_sum_read")) & (F.col("_sq_written") == F.col("_sq_read"))
         & (F.col("rows_written") == F.col("rows_read"))).alias("checksum_equal"),
    )



def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and hour of day: row count and sketch-based price quartiles over all history.

    ``percentile_approx`` keeps a mergeable sketch per group, so map tasks
    pre-aggregate and no group is ever held whole in memory.
    """
    feats = common.features(spark, data_dir).where(F.col(FE.TARGET).isNotNull())
    q = approx_quantiles(F.col(FE.TARGET))
    return feats.groupBy(*KEYS, "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *KEYS, "hour", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and series: exact rows, approximate distinct hours (HyperLogLog++, 1% target
    error) and the exact first and last hour."""
    parts = []
    for feed, table in (("imbalance", "imbalance_raw"), ("solar", "solar_raw"), ("wind", "wind_raw"),
                        ("demand", "demand_raw")):
        hour = hour_floor(F.col("ts"))
        parts.append(read_table(spark, data_dir, table).groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(hour, 0.01).alias("approx_hours"),
            F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"),
        ).select(F.lit(feed).alias("feed"), *KEYS, "rows", "approx_hours", "first_hour", "last_hour"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: imputed master, price target, utilization rates, row lags and encodings."""
    return common.features(spark, data_dir)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free, filled training matrix with ``is_filled`` for inserted hours."""
    return common.training_set(spark, data_dir)
