"""Daily time series models, built from window functions and aggregates to fit any number of series in parallel.

The input is pre-aggregated to one row per series and day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 56
# A day above this multiple of its centered 7-day median (plus a noise margin) is an outlier, not seasonality.
BURST_RATIO = 1.75
LEARNING_DAYS = 14
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def fill_missing_days(
    counts: DataFrame, key: str, last_day: Column | None = None
) -> DataFrame:
    """Zero-fill missing days from each series' first ``day`` through its last, or through ``last_day`` if given."""
    calendar = counts.groupBy(key).agg(
        F.sequence(F.min("day"), F.max("day") if last_day is None else last_day).alias(
            "days"
        )
    )
    return (
        calendar.select(key, F.explode("days").alias("day"))
        .join(counts, [key, "day"], "left")
        .fillna(0)
    )


def fit_weekly_trend(history: DataFrame, key: str, origin: Column) -> DataFrame:
    """Fit volume = (level + slope * days since origin) * weekday factor to each gapless series.

    Spikes are replaced by the centered 7-day median, and weights decay exponentially with age.
    Returns one row per series: ``level``, ``slope``, ``factors`` (keyed by weekday) and the unweighted ``mean``.
    """
    centered_week = _day_window(key, -3, 3)
    rolling_median = F.percentile("volume", 0.5).over(centered_week)
    is_spike = F.col("volume") > BURST_RATIO * rolling_median + 3 * F.sqrt(
        rolling_median + 1
    )
    cleaned = history.withColumns(
        {
            "calm": F.when(is_spike, rolling_median).otherwise(F.col("volume")),
            "weekday": F.weekday("day"),
        }
    )
    weekday_window = Window.partitionBy(key, "weekday")
    seasonal = cleaned.withColumn(
        "smooth", F.avg("calm").over(centered_week)
    ).withColumn(
        "factor",
        (F.sum("calm").over(weekday_window) + 1)
        / (F.sum("smooth").over(weekday_window) + 1),
    )

    x = F.datediff("day", origin).cast("double")
    y = F.col("calm") / F.col("factor")
    weight = F.col("factor") * F.pow(2, x / HALF_LIFE_DAYS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    fitted_slope = F.try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    slope = F.when(F.count("*") >= LEARNING_DAYS, fitted_slope).otherwise(0.0)
    return seasonal.groupBy(key).agg(
        (weighted_mean(y) - slope * weighted_mean(x)).alias("level"),
        slope.alias("slope"),
        F.avg("volume").alias("mean"),
        F.map_from_entries(F.collect_set(F.struct("weekday", "factor"))).alias(
            "factors"
        ),
    )


def predict_weekly_trend(day: Column, origin: Column) -> Column:
    """Predict the volume on ``day`` from a ``fit_weekly_trend`` row, or 0 if there is no model."""
    trend = F.col("level") + F.col("slope") * F.datediff(day, origin)
    return F.greatest(
        trend * F.coalesce(F.try_element_at("factors", F.weekday(day)), F.lit(1.0)),
        F.lit(0.0),
    )


def with_expected_volume(
    series: DataFrame, key: str, volume_column: str, output_column: str
) -> DataFrame:
    """Add each day's expected volume using only prior days: the trailing median times the weekday's median ratio."""
    with_level = series.withColumn(
        "_level",
        F.percentile(volume_column, 0.5).over(_day_window(key, -LEARNING_DAYS, -1)) + 1,
    )
    weekday_window = (
        Window.partitionBy(key, F.weekday("day")).orderBy("day").rowsBetween(-8, -1)
    )
    weekday_ratio = F.percentile(
        (F.col(volume_column) + 1) / F.col("_level"), 0.5
    ).over(weekday_window)
    expected = F.col("_level") * F.coalesce(weekday_ratio, F.lit(1.0)) - 1
    return with_level.withColumn(
        output_column, F.when(expected < 0, 0.0).otherwise(expected)
    ).drop("_level")


def expected_count(key: str, count_column: str, volume_column: str) -> Column:
    """Estimate a day's count as its volume times the count-to-volume ratio of the previous four weeks."""
    trailing_window = _day_window(key, -28, -1)
    return F.col(volume_column) * F.try_divide(
        F.sum(count_column).over(trailing_window),
        F.sum(volume_column).over(trailing_window),
    )


def with_anomaly_scores(
    series: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_score``, a robust z-score of each measure relative to ``expected_<measure>``.

    The Anscombe transform stabilizes the variance of the counts. If prior days are overdispersed, residuals
    are scaled by their MAD-based standard deviation. Scores are null during the ``LEARNING_DAYS`` warm-up period.
    """
    residuals = {
        f"{name}_score": 2
        * (F.sqrt(F.col(name) + 3 / 8) - F.sqrt(F.col(f"expected_{name}") + 3 / 8))
        for name in measures
    }
    trailing_window = _day_window(key, -28, -1)
    has_enough_history = F.count("*").over(trailing_window) >= LEARNING_DAYS

    def robust_z_score(name: str) -> Column:
        sigma = MAD_TO_SIGMA * F.percentile(F.abs(name), 0.5).over(trailing_window)
        return F.when(has_enough_history, F.col(name) / F.greatest(sigma, F.lit(1.0)))

    return series.withColumns(residuals).withColumns(
        {name: robust_z_score(name) for name in residuals}
    )


def _day_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    return Window.partitionBy(key).orderBy("day").rowsBetween(start_offset, end_offset)
