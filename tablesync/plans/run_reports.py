"""Reports on ledger runs: changes captured, changes missed and replication lag.

``changes_df`` is a DataFrame of distinct document versions, as returned by ``Source.change_log``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import millis_between, utc_day
from tablesync.operators.coverage import Coverage
from tablesync.operators.quantiles import exact_percentiles
from tablesync.plans.ledger import get_ledger_coverage
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import materialize


def count_changes_in_gaps(
    ledger_df: DataFrame, changes_df: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per gap between run windows, with a change count for each table."""
    gaps_df = materialize(get_ledger_coverage(ledger_df).gaps())
    count_exprs = [
        F.count_if(F.col("table_name") == name).alias(f"{name}_changes")
        for name in table_names
    ]
    combined_df = union_all([gaps_df, Coverage(gaps_df).covering(changes_df)])
    return combined_df.groupBy(
        F.col("start").alias("gap_start"), F.col("end").alias("gap_end")
    ).agg(*count_exprs)


def count_changes_by_run(
    ledger_df: DataFrame, changes_df: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Count versions, documents and versions shared with overlapping runs, per run window and table."""
    coverage = get_ledger_coverage(ledger_df)
    grouped_changes = coverage.covering(coverage.annotate(changes_df)).groupBy(
        "run_id", "table_name"
    )
    counts_df = grouped_changes.agg(
        F.count("*").alias("versions"),
        F.count_distinct("doc_id").alias("documents"),
        F.count_if(F.col("windows") > 1).alias("shared_versions"),
    )
    run_tables_df = ledger_df.select(
        F.col("id").alias("run_id"),
        F.explode(F.lit(list(table_names))).alias("table_name"),
    )
    return run_tables_df.join(counts_df, ["run_id", "table_name"], "left").fillna(0)


def compute_daily_lag(ledger_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute exact lag percentiles per UTC day, measured from a change until its first covering run was recorded."""
    annotated_df = get_ledger_coverage(ledger_df).annotate(
        changes_df, F.min("recorded_at").alias("carried_at")
    )
    day = utc_day(F.col("changed_at"))
    lag_ms = millis_between(F.col("changed_at"), F.col("carried_at"))
    histogram_df = materialize(
        annotated_df.groupBy(day.alias("change_date"), lag_ms.alias("value")).count()
    )
    totals_df = histogram_df.groupBy("change_date").agg(
        F.sum("count").alias("versions"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
            "uncovered"
        ),
    )
    percentiles_df = exact_percentiles(
        histogram_df, ["change_date"], {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    )
    return totals_df.join(percentiles_df, "change_date", "left")
