"""Validity periods as half-open year intervals: ``start`` is inclusive and ``end`` exclusive.

A null start is unbounded and a null end means the period is still valid. Years have at most four
digits, so work grouped by owner and year is bounded however many periods one owner has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import repartition_for_fanout
from touchline.operators.joins import skew_join
from touchline.operators.latest import first_per_key

_TILE_SIZE = 128


@dataclass(frozen=True)
class Period:
    """Column names that define a validity period. ``label`` is unique within its ``owner``."""

    owner: str
    label: str
    start: str
    end: str

    @property
    def first_year(self) -> str:
        """SQL expression for the first year covered."""
        return f"coalesce({self.start}, 0)"

    def covers(self, year: str) -> str:
        """Return a SQL predicate that checks whether the period covers ``year``."""
        return f"{self.first_year} <= {year} AND ({self.end} IS NULL OR {year} < {self.end})"


def close_superseded(periods: DataFrame, period: Period) -> DataFrame:
    """Close each open period whose owner has a later open one, and flag it ``auto_closed``.

    Its end is set to the start of the owner's next period, whether open or closed. Periods with a
    null start are never closed and close no others. Periods with equal starts do not close each other.
    """
    owner = period.owner
    start = period.start
    end = period.end
    later_window = (
        f"OVER (PARTITION BY {owner} ORDER BY {start} DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    inferred_ends = (
        periods.filter(f"{start} IS NOT NULL")
        .groupBy(owner, start)
        .agg(F.expr(f"bool_or({end} IS NULL) AS _open"))
        .selectExpr(
            owner,
            start,
            f"IF(bool_or(_open) {later_window}, min({start}) {later_window}, NULL) AS _end",
        )
        .filter("_end IS NOT NULL")
    )
    return skew_join(periods, inferred_ends, [owner, start]).selectExpr(
        *(
            f"coalesce({end}, _end) AS {end}" if name == end else name
            for name in periods.columns
        ),
        f"{end} IS NULL AND _end IS NOT NULL AS auto_closed",
    )


def join_valid_period(
    facts: DataFrame, periods: DataFrame, period: Period, year_col: str
) -> DataFrame:
    """Left-join each fact to its owner's period that covers ``year_col`` (a point-in-time join).

    Multiple matches are resolved by latest start, then smallest label, so no fact is duplicated.
    The period is selected once per owner and year rather than once per fact.
    """
    join_keys = [period.owner, year_col]
    fact_keys = facts.select(*join_keys).distinct()
    covering = skew_join(periods, fact_keys, [period.owner], "inner").filter(
        period.covers(year_col)
    )
    order_by = [f"{period.first_year} DESC", period.label]
    return skew_join(facts, first_per_key(covering, join_keys, order_by), join_keys)


def find_overlapping_periods(periods: DataFrame, period: Period) -> DataFrame:
    """Find pairs of periods with the same owner that overlap by at least one year.

    Returns the owner, ``label_a`` < ``label_b`` and the overlap's ``from_year`` and ``to_year``.
    Two periods overlap if and only if one covers the other's first year. Joining on that year
    matches only overlapping periods, so the cost scales with the output size. Skewed years are
    split into a grid of tiles, which are distributed across all tasks.
    """
    owner = period.owner
    label = period.label
    end = period.end
    non_empty = periods.filter(period.covers(period.first_year))
    first_years = non_empty.groupBy(owner).agg(
        F.expr(f"collect_set({period.first_year}) AS _years")
    )
    covering = skew_join(non_empty, first_years, [owner], "inner").selectExpr(
        owner,
        label,
        end,
        f"{period.first_year} AS _since",
        f"explode(filter(_years, _year -> {period.covers('_year')})) AS from_year",
    )
    grid_sizes = covering.groupBy(owner, "from_year").agg(
        F.expr(f"ceil(count(*) / {_TILE_SIZE}) AS _rows"),
        F.expr(f"ceil(count_if(_since = from_year) / {_TILE_SIZE}) AS _columns"),
    )
    covering = skew_join(covering, grid_sizes, [owner, "from_year"], "inner")
    tile_keys = [owner, "from_year", "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        salt_expr = f"pmod(xxhash64({label}), {salt_axis}s) AS {salt_axis}"
        return df.selectExpr(
            "*",
            salt_expr,
            f"explode(sequence(0L, {replicate_axis}s - 1)) AS {replicate_axis}",
        )

    starting = assign_tiles(covering.filter("_since = from_year"), "_column", "_row")
    starting = starting.selectExpr(*tile_keys, f"{label} AS _label", f"{end} AS _end")
    return (
        repartition_for_fanout(assign_tiles(covering, "_row", "_column"), *tile_keys)
        .join(repartition_for_fanout(starting, *tile_keys), tile_keys)
        .filter(f"_since < from_year OR {label} < _label")
        .selectExpr(
            owner,
            f"least({label}, _label) AS label_a",
            f"greatest({label}, _label) AS label_b",
            "from_year",
            f"least({end}, _end) AS to_year",
        )
    )
