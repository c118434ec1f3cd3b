"""Range-join timestamps to time windows that may overlap, repeat or leave gaps, without a nested loop join.

The timeline is bucketed into slots at the quantiles of the window end times, and windows are split at the slot
boundaries. The range join then becomes an equi-join on the slot plus a range check against the few intervals
in that slot, even when the runs are unevenly distributed over time.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.ranges import array_literal, range_index, compute_split_points
from tablesync.functions.times import EPOCH, Period, from_epoch_micros
from tablesync.operators.ordering import GREATEST, in_ranges, with_preceding_aggregate
from tablesync.operators.skew import lookup_join
from tablesync.operators.versions import VERSION
from tablesync.runtime.scratch import materialize

MAX_SLOTS = 50_000
# Sentinel for an unbounded start, in epoch microseconds. Earlier than any real timestamp.
_MIN_START_MICROS = -(2**62)


class _Slots(NamedTuple):
    """Time slots delimited by ``cuts`` (epoch microseconds). ``span`` runs from the earliest start to the latest end."""

    cuts: list[int]
    span: Period

    def number(self, micros: Column) -> Column:
        return range_index(micros, self.cuts)

    def start(self, slot_index: Column) -> Column:
        return array_literal([_MIN_START_MICROS, *self.cuts, -_MIN_START_MICROS])[
            slot_index
        ]


class Coverage:
    """The time covered by windows with a ``start`` (null if unbounded) and an exclusive ``end``."""

    def __init__(self, windows: DataFrame):
        self._windows = windows.filter(
            F.col("start").isNull() | (F.col("start") < F.col("end"))
        )

    def covering(self, versions: DataFrame) -> DataFrame:
        """Join each version to every window that contains its ``changed_at``.

        Versions before the first window or after the last are filtered out at scan time.
        """
        return self._match(
            versions.filter(self._slots.span.contains(F.col("changed_at"))),
            self._pieces,
            "inner",
        )

    def annotate(self, versions: DataFrame, *aggregates: Column) -> DataFrame:
        """Add the count (``windows``) and ``aggregates`` of the windows containing each version's ``changed_at``.

        Overlapping windows are aggregated first, so the join never fans out.
        """
        return self.annotate_with(versions, self.segments(*aggregates))

    def annotate_with(self, versions: DataFrame, segments: DataFrame) -> DataFrame:
        """Like ``annotate``, but with precomputed ``segments`` that can be reused across batches."""
        return self._match(versions, segments, "left").fillna({"windows": 0})

    def segments(self, *aggregates: Column) -> DataFrame:
        """Return disjoint intervals within which the set of covering windows is constant."""
        bounds = self._pieces.select(
            "_slot", F.explode(F.array("_low", "_high")).alias("_from")
        ).distinct()
        intervals = bounds.withColumn(
            "_to", F.lead("_from").over(Window.partitionBy("_slot").orderBy("_from"))
        )
        covered = intervals.join(self._pieces, "_slot").filter(
            _in_bounds(F.col("_from"))
        )
        segments = covered.groupBy("_slot", "_from", "_to").agg(
            F.count("*").alias("windows"), *aggregates
        )
        return materialize(
            segments.withColumnsRenamed({"_from": "_low", "_to": "_high"})
        )

    def gaps(self) -> DataFrame:
        """Return the ``start`` and ``end`` of each maximal gap between two covered intervals."""
        longest_windows = self._windows.groupBy("start").agg(F.max("end").alias("end"))
        with_max_end = with_preceding_aggregate(
            in_ranges(longest_windows, ["start"]),
            "reached",
            GREATEST,
            F.col("end"),
            order=["start"],
        )
        gaps = with_max_end.filter(F.col("reached") < F.col("start"))
        return gaps.select(F.col("reached").alias("start"), F.col("start").alias("end"))

    @cached_property
    def _slots(self) -> _Slots:
        start, end = _bounds()
        stats = self._windows.agg(F.min(start), F.max(end), F.count("*"))
        min_start, max_end, window_count = stats.first()
        if not window_count:
            return _Slots([], Period(EPOCH, EPOCH))
        span = Period(
            None if min_start == _MIN_START_MICROS else from_epoch_micros(min_start),
            from_epoch_micros(max_end),
        )
        return _Slots(
            compute_split_points(self._windows, end, min(window_count, MAX_SLOTS)), span
        )

    @cached_property
    def _pieces(self) -> DataFrame:
        slots, slot = self._slots, F.col("_slot")
        start, end = _bounds()
        overlapping_slots = F.explode(
            F.sequence(slots.number(start), slots.number(end - 1))
        )
        bounds = {
            "_low": F.greatest(start, slots.start(slot)),
            "_high": F.least(end, slots.start(slot + 1)),
        }
        return materialize(
            self._windows.withColumn("_slot", overlapping_slots).withColumns(bounds)
        )

    def _match(self, versions: DataFrame, intervals: DataFrame, how: str) -> DataFrame:
        changed_at_micros = F.unix_micros("changed_at")
        with_slot = versions.withColumn("_slot", self._slots.number(changed_at_micros))
        joined = lookup_join(
            with_slot,
            intervals,
            ["_slot"],
            spread_by=VERSION,
            how=how,
            where=_in_bounds(changed_at_micros),
        )
        return joined.drop("_slot", "_low", "_high")


def _bounds() -> tuple[Column, Column]:
    return F.coalesce(F.unix_micros("start"), F.lit(_MIN_START_MICROS)), F.unix_micros(
        "end"
    )


def _in_bounds(micros: Column) -> Column:
    return (F.col("_low") <= micros) & (micros < F.col("_high"))
