"""Traffic volume forecasting based on weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    hour,
    lit,
    sequence,
    try_divide,
)

from roadlake.feeds import TRAFFIC
from roadlake.functions.numbers import clip, null_as_zero
from roadlake.functions.times import add_hours, is_weekend, time_bucket
from roadlake.operators.quantiles import exact_quantiles
from roadlake.plans.silver import clean_traffic
from roadlake.plans.weather import with_hour
from roadlake.registry import job

# Reading count at which an area's slot median and the pooled estimate get equal weight.
_SHRINKAGE_READINGS = 20


def forecast_volume(
    history_df: DataFrame, start: Column, horizon_hours: int
) -> DataFrame:
    """Return an hourly ``forecast`` per area for ``horizon_hours`` hours from ``start``.

    The forecast is the area's median volume in the cleaned traffic history for that hour of a
    weekday or weekend. With few readings, it shrinks toward the seasonal profile pooled across
    all areas, scaled to the area's level.
    """
    slot_keys = ["weekend", "hour_of_day"]
    area_slot_keys = ["area", *slot_keys]
    readings = col("readings")
    median = col("median")
    level = col("level")

    slotted_df = _add_time_slot(history_df, col("date_time"))
    medians_df = exact_quantiles(
        slotted_df, area_slot_keys, "vehicle_count", {"median": 0.5}
    )
    area_window = Window.partitionBy("area")
    slot_stats_df = (
        slotted_df.groupBy(*area_slot_keys)
        .agg(count("*").alias("readings"))
        .join(medians_df, area_slot_keys, "left")
        .withColumn(
            "level",
            F.sum(median * readings).over(area_window)
            / F.sum(readings).over(area_window),
        )
    )
    seasonality_df = slot_stats_df.groupBy(*slot_keys).agg(
        try_divide(F.sum(median * readings), F.sum(level * readings)).alias("shape")
    )

    pooled = level * coalesce("shape", lit(1.0))
    weight = readings / (readings + _SHRINKAGE_READINGS)
    bounds = TRAFFIC.measure("vehicle_count")
    forecast = clip(
        pooled + null_as_zero(weight * (median - pooled)), bounds.low, bounds.high
    )
    return (
        slot_stats_df.groupBy("area")
        .agg(F.max(level).alias("level"))
        .withColumn("step", explode(sequence(lit(0), lit(horizon_hours - 1))))
        .withColumn("hour_start", add_hours(start, col("step")))
        .transform(_add_time_slot, col("hour_start"))
        .join(seasonality_df, slot_keys, "left")
        .join(slot_stats_df.drop("level"), area_slot_keys, "left")
        .select("area", "hour_start", forecast.alias("forecast"))
    )


@job
def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Backtest each area's hourly volume forecast against actuals for the last ``days`` days."""
    traffic_df = clean_traffic(spark, data_dir, ["area", "date_time", "vehicle_count"])
    event_time = col("date_time")
    first_day = add_hours(time_bucket(F.max(event_time), "day"), -24 * (days - 1))
    start = lit(traffic_df.agg(first_day.cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    actuals_df = (
        with_hour(traffic_df.filter(event_time >= start))
        .groupBy("area", "hour_start")
        .agg(avg("vehicle_count").alias("actual"))
    )
    return (
        forecast_volume(traffic_df.filter(event_time < start), start, 24 * days)
        .join(actuals_df, ["area", "hour_start"], "left")
        .select("area", "hour_start", "actual", "forecast")
    )


def _add_time_slot(rows: DataFrame, time: Column) -> DataFrame:
    return rows.withColumns({"weekend": is_weekend(time), "hour_of_day": hour(time)})
