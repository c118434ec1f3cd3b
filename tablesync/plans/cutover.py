"""Cutover planning models: daily volume forecasting, run duration prediction and anomaly detection."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import join_matching_names
from tablesync.functions.times import (
    ALL_TIME,
    Instant,
    at,
    before,
    instant,
    millis_between,
    utc_day,
)
from tablesync.model.spec import TableSpec
from tablesync.operators import forecasting
from tablesync.operators.reports import null_cells
from tablesync.operators.versions import distinct_versions
from tablesync.plans.ledger import get_ledger_coverage
from tablesync.runtime.folders import Location
from tablesync.runtime.frames import literal_rows, union_with_labels
from tablesync.runtime.scratch import materialize
from tablesync.runtime.threads import for_each_table
from tablesync.sources.documents import Source
from tablesync.sources.warehouse import StagedRows

log = logging.getLogger(__name__)

BATCH_METRICS = ("versions", "null_cells", "deleted_rows", "rejected_rows")
ANOMALY_THRESHOLD = 4.0


def forecast_volume(
    source: Source, tables: Sequence[TableSpec], start: Instant, days: int, path: str
) -> DataFrame:
    """Forecast daily changed-document counts for ``days`` days from ``start``, training only on earlier data.

    Returns ``table_name``, ``change_date``, ``actual`` and ``forecast``. Each table's mean absolute error,
    and that of a historical-mean baseline, is logged and written to ``<path>/errors``.
    """
    first_day = instant(start).date()
    origin = F.lit(first_day)
    period = before(first_day + timedelta(days=days))
    changes = union_with_labels(
        {table.name: source.versions(table, period) for table in tables}
    )
    by_day = changes.groupBy("table_name", utc_day(F.col("changed_at")).alias("day"))
    volumes = materialize(by_day.agg(F.count_distinct("doc_id").alias("volume")))

    history = forecasting.fill_missing_days(
        volumes.filter(F.col("day") < origin), "table_name", F.date_sub(origin, 1)
    )
    models = forecasting.fit_weekly_trend(history, "table_name", origin)
    horizon = [
        (table.name, first_day + timedelta(days=day))
        for table in tables
        for day in range(days)
    ]
    forecasts = materialize(
        literal_rows(source.spark, horizon, "table_name string, day date")
        .join(models, "table_name", "left")
        .join(volumes, ["table_name", "day"], "left")
        .select(
            "table_name",
            F.col("day").alias("change_date"),
            F.coalesce("volume", F.lit(0)).alias("actual"),
            F.round(forecasting.predict_weekly_trend(F.col("day"), origin), 2).alias(
                "forecast"
            ),
            F.coalesce("mean", F.lit(0.0)).alias("baseline"),
        )
    )
    errors = forecasts.groupBy("table_name").agg(
        *_build_mae_columns(F.col("actual"), F.col("forecast"), F.col("baseline"))
    )
    _report_errors(errors, path)
    return forecasts.drop("baseline")


def build_run_features(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the runs with a positive-length window, each with its ``changes`` count and ``features`` vector."""
    start = F.col("dump_started_at")
    end = F.col("dump_ended_at")
    runs = ledger.filter(start < end)
    change_counts = (
        get_ledger_coverage(runs)
        .covering(changes)
        .groupBy("run_id")
        .agg(F.count("*").alias("changes"))
    )
    run_windows = runs.select(
        F.col("id").alias("run_id"),
        end,
        "duration",
        millis_between(start, end).alias("window_ms"),
    )
    run_stats = materialize(
        run_windows.join(change_counts, "run_id", "left").fillna({"changes": 0})
    )
    return run_stats.withColumn(
        "features", array_to_vector(F.array("window_ms", "changes"))
    )


def fit_duration_model(runs: DataFrame) -> LinearRegressionModel:
    """Regress duration on window length and change count, then refit with outliers (stalled runs) downweighted."""
    regression = LinearRegression(
        labelCol="duration", weightCol="weight", solver="normal", regParam=1.0
    )
    initial_model = regression.fit(runs.withColumn("weight", F.lit(1.0)))
    residuals = initial_model.transform(runs).withColumn(
        "miss", F.abs(F.col("duration") - F.col("prediction"))
    )
    median_residual = max(
        residuals.agg(F.percentile_approx("miss", 0.5)).first()[0], 1.0
    )
    weight = median_residual / F.greatest("miss", F.lit(median_residual))
    return regression.fit(
        residuals.select("duration", "features", weight.alias("weight"))
    )


def predict_durations(
    ledger: DataFrame, changes: DataFrame, split_time: Instant, path: str
) -> DataFrame:
    """Train on runs that ended before ``split_time`` and predict the duration of later runs as ``predicted_ms``.

    The model is saved to ``<path>/model`` and reloaded for scoring. Its mean absolute error, and that of
    a training-mean baseline, is logged and written to ``<path>/errors``.
    """
    runs = build_run_features(ledger, changes)
    is_holdout = F.col("dump_ended_at") >= at(split_time)
    training = runs.filter(~is_holdout & F.col("duration").isNotNull())
    holdout = runs.filter(is_holdout)
    mean_duration = training.agg(F.avg("duration")).first()[0]
    if mean_duration is None:
        predictions = holdout.withColumn("predicted_ms", F.lit(None).cast("double"))
    else:
        model_path = (Location(runs.sparkSession, path) / "model").path
        fit_duration_model(training).save(model_path)
        scored = LinearRegressionModel.load(model_path).transform(holdout)
        predictions = scored.withColumn(
            "predicted_ms", F.greatest(F.round("prediction"), F.lit(0.0))
        )
        _report_errors(
            predictions.agg(
                *_build_mae_columns(
                    F.col("duration"), F.col("predicted_ms"), F.lit(mean_duration)
                )
            ),
            path,
        )
    return predictions.select("run_id", "changes", "duration", "predicted_ms")


def compute_daily_batch_metrics(
    source: Source, tables: Sequence[TableSpec]
) -> DataFrame:
    """Compute ``BATCH_METRICS`` per table and UTC ``day`` over all source versions written that day."""

    def compute_table_metrics(table: TableSpec) -> DataFrame:
        is_deleted = (
            F.col("deleted_at").isNotNull()
            if "deleted_at" in table.column_names
            else F.lit(False)
        )
        flattened = source.flat(table, ALL_TIME, keep=distinct_versions)
        return materialize(
            flattened.groupBy(utc_day(F.col("changed_at")).alias("day")).agg(
                F.count("*").alias("versions"),
                F.sum(null_cells(table)).alias("null_cells"),
                F.count_if(is_deleted).alias("deleted_rows"),
                F.count_if(~F.col("sound")).alias("rejected_rows"),
            )
        )

    return union_with_labels(
        for_each_table(source.spark, tables, compute_table_metrics)
    )


def flag_anomalies(
    metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each day of ``compute_daily_batch_metrics`` against earlier days only, as a pre-merge check would.

    ``score`` is the largest deviation across the metrics and ``reasons`` lists those above ``threshold``.
    Days with no changes are also scored, since missing data can indicate a broken export.
    """
    daily_metrics = forecasting.fill_missing_days(metrics, "table_name")
    expected = forecasting.with_expected_volume(
        daily_metrics, "table_name", "versions", "expected_versions"
    ).withColumns(
        {
            f"expected_{name}": forecasting.expected_count(
                "table_name", name, "versions"
            )
            for name in BATCH_METRICS[1:]
        }
    )
    deviations = {name: F.abs(f"{name}_score") for name in BATCH_METRICS}
    reasons = join_matching_names(
        {name: deviation > threshold for name, deviation in deviations.items()}
    )
    return forecasting.with_anomaly_scores(
        expected, "table_name", BATCH_METRICS
    ).select(
        "table_name",
        F.col("day").alias("change_date"),
        *BATCH_METRICS,
        F.round("expected_versions", 2).alias("expected_versions"),
        F.round(F.greatest(*deviations.values()), 2).alias("score"),
        (reasons != "").alias("unusual"),
        F.nullif(reasons, F.lit("")).alias("reasons"),
    )


def _build_mae_columns(
    actual: Column, predicted: Column, baseline: Column
) -> list[Column]:
    return [
        F.avg(F.abs(actual - predicted)).alias("model_error"),
        F.avg(F.abs(actual - baseline)).alias("baseline_error"),
    ]


def _report_errors(errors: DataFrame, path: str) -> None:
    """Write and log mean absolute errors, one row per model."""
    output_dir = Location(errors.sparkSession, path)
    for row in (
        StagedRows.write(errors, output_dir, output_dir / "errors").read().collect()
    ):
        log.info("mean absolute error: %s", row.asDict())
