"""Forecasting new jobs per country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions.postings import country_or_unknown
from jobstrata.functions.times import explode_date_range, utc_date
from jobstrata.operators.dedupe import first_per_key
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.tables import read_table
from jobstrata.storage.workspace import materialise

HALF_LIFE_DAYS = 28
# Averaging these percentiles approximates a weighted interquartile mean.
MIDDLE_PERCENTILES = [0.3, 0.4, 0.5, 0.6, 0.7]


def forecast_days(
    daily_counts: DataFrame, origins: DataFrame, horizon: int
) -> DataFrame:
    """Compute ``forecast_jobs`` per country for ``horizon`` days from each ``origin``, using only earlier days.

    A forecast is the weekday's baseline total multiplied by the country's share of jobs. The full history is
    exponentially weighted with a four-week half-life. Pooling weekly seasonality across countries stabilises
    low-volume ones, and a trimmed mean keeps the baseline robust to an outage and the backlog that follows it.
    """
    valid_origins = origins.withColumn(
        "first_day", daily_counts.agg(F.min("day")).scalar()
    ).filter("first_day < origin")
    date_spine = valid_origins.withColumn(
        "day", explode_date_range("first_day", F.date_sub("origin", 1))
    )
    history = date_spine.join(daily_counts, "day", "left").fillna({"jobs": 0})
    weight = F.ceil(1e6 * F.pow(0.5, F.datediff("origin", "day") / HALF_LIFE_DAYS))

    percentiles = F.percentile("jobs", MIDDLE_PERCENTILES, weight)
    trimmed_mean = F.aggregate(percentiles, F.lit(0.0), lambda acc, x: acc + x) / len(
        MIDDLE_PERCENTILES
    )
    baseline_map = F.map_from_entries(F.collect_list(F.struct("weekday", "typical")))
    baselines = (
        history.groupBy("origin", "day")
        .agg(F.sum("jobs").alias("jobs"))
        .groupBy("origin", F.weekday("day").alias("weekday"))
        .agg(trimmed_mean.alias("typical"))
        .groupBy("origin")
        .agg(baseline_map.alias("week"), F.avg("typical").alias("any_day"))
    )
    shares = (
        history.groupBy("origin", "country")
        .agg(F.sum(F.col("jobs") * weight.cast("double")).alias("jobs"))
        .filter(F.col("jobs") > 0)
        .withColumn(
            "share", F.col("jobs") / F.sum("jobs").over(Window.partitionBy("origin"))
        )
    )
    forecast_grid = shares.join(baselines, "origin").withColumn(
        "day", explode_date_range("origin", F.date_add("origin", horizon - 1))
    )
    baseline = F.coalesce(F.try_element_at("week", F.weekday("day")), "any_day")
    return forecast_grid.select(
        "country", "day", (F.col("share") * baseline).alias("forecast_jobs")
    )


def posting_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 14
) -> DataFrame:
    """Forecast new jobs per country for the next ``horizon`` days, and backtest on the last ``horizon`` days.

    The backtest uses only earlier days and includes ``actual_jobs`` for comparison.
    """
    silver = read_table(spark, data_dir, "silver_jobs").select(
        "id", "country", *DELIVERY_ORDER
    )
    daily_stats = materialise(
        first_per_key(silver, ["id"], DELIVERY_ORDER, last_seen=F.max("ingested_at"))
        .groupBy(country_or_unknown(), utc_date("ingested_at").alias("day"))
        .agg(F.count("*").alias("jobs"), utc_date(F.max("last_seen")).alias("last_day"))
    )
    latest_date = daily_stats.agg(F.max("last_day").alias("today"))
    daily_counts = daily_stats.drop("last_day")
    start_date = F.date_sub("today", horizon - 1)
    end_date = F.date_add("today", horizon)
    origins = latest_date.select(
        F.explode(F.array(start_date, F.date_add("today", 1))).alias("origin")
    )
    return (
        daily_stats.select("country")
        .distinct()
        .withColumn("today", latest_date.scalar())
        .withColumn("day", explode_date_range(start_date, end_date))
        .join(daily_counts, ["country", "day"], "left")
        .join(forecast_days(daily_counts, origins, horizon), ["country", "day"], "left")
        .fillna(0)
        .select(
            "country",
            F.col("day").alias("forecast_date"),
            F.when(F.col("day") <= F.col("today"), F.col("jobs")).alias("actual_jobs"),
            "forecast_jobs",
        )
    )
