"""Operations that follow foreign keys across a set of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.model.spec import TableSpec
from tablesync.operators.skew import lookup_join
from tablesync.runtime.frames import union_all


def with_child_count(
    parent_df: DataFrame, key: str, child_df: DataFrame, foreign_key: str, name: str
) -> DataFrame:
    """Add column ``name``, counting the child rows whose ``foreign_key`` references each parent's ``key``.

    Child rows are aggregated before the join.
    """
    counts_df = child_df.groupBy(F.col(foreign_key).alias(key)).agg(
        F.count("*").alias(name)
    )
    return parent_df.join(counts_df, key, "left").select(
        *parent_df.columns, F.coalesce(name, F.lit(0)).alias(name)
    )


def mark_cascade(
    dfs: Mapping[str, DataFrame],
    tables: Sequence[TableSpec],
    root: TableSpec,
    condition: Column,
) -> dict[str, DataFrame]:
    """Add a ``marked`` flag for ``root`` rows matching ``condition`` and propagate it to child tables.

    A child row is marked if any of its cascading foreign keys references a marked row. Tables that the
    cascade does not reach are omitted from the result.
    """
    marked_dfs = {
        root.name: dfs[root.name].withColumn("marked", condition.eqNullSafe(True))
    }
    for table in sorted(tables, key=lambda table: table.depth):
        for fk in table.foreign_keys:
            if not fk.cascade or fk.parent.name not in marked_dfs:
                continue
            parent_df = marked_dfs[fk.parent.name].filter("marked")
            keys_df = parent_df.select(
                F.col(fk.parent.primary_key).alias(fk.column), F.lit(True).alias("_hit")
            )
            child_df = marked_dfs.get(
                table.name, dfs[table.name].withColumn("marked", F.lit(False))
            )
            joined_df = lookup_join(
                child_df,
                keys_df,
                [fk.column],
                spread_by=[table.primary_key],
                profile=dfs[table.name],
            )
            marked_dfs[table.name] = joined_df.withColumn(
                "marked", F.col("marked") | F.col("_hit").isNotNull()
            ).drop("_hit")
    return marked_dfs


def closed_subset(
    dfs: Mapping[str, DataFrame],
    tables: Sequence[TableSpec],
    root: TableSpec,
    condition: Column,
) -> dict[str, DataFrame]:
    """Return ``root`` rows matching ``condition``, their cascading descendants, and the parent rows they reference."""
    marked_dfs = mark_cascade(dfs, tables, root, condition)
    subset = {
        name: df.filter("marked").drop("marked") for name, df in marked_dfs.items()
    }
    for table in sorted(tables, key=lambda table: table.depth, reverse=True):
        fk_dfs = [
            subset[child.name].select(F.col(fk.column).alias(table.primary_key))
            for child in tables
            for fk in child.foreign_keys
            if fk.parent.name == table.name and child.name in subset
        ]
        if fk_dfs and table.name not in subset:
            subset[table.name] = dfs[table.name].join(
                union_all(fk_dfs).distinct(), table.primary_key, "left_semi"
            )
    return subset
