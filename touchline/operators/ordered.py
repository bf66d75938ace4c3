"""Window operations over ordered groups that stay parallel under data skew.

A plain window sorts each group in a single task, and is used for normal-sized groups. Oversized
groups are range-partitioned by group key *and* sort order into consecutive slices. The slices
are processed independently and then reconciled at their boundaries.

The input is read more than once, so it should be a stored table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join, disable_broadcast
from touchline.operators.keys import assign_keys, sorted_slices
from touchline.scratch import checkpoint

# Maximum group size for a plain window, and the block size used to split larger groups.
_WINDOW_ROWS = 100_000
_BLOCK_ROWS = 4096

_MAX_BROADCAST_KEYS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    whole: Transform,
    in_pieces: Transform,
) -> DataFrame:
    """Apply ``whole`` to groups of up to ``limit`` rows, and ``in_pieces`` to larger groups.

    Both must give the same result, because ``in_pieces`` is applied to all groups when there are
    too many oversized keys to broadcast.
    """
    oversized = df.groupBy(*keys).count().filter(f"count > {limit}").drop("count")
    collected_keys = oversized.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if not collected_keys.num_rows:
        return whole(df)
    if collected_keys.num_rows > _MAX_BROADCAST_KEYS:
        return in_pieces(df)
    oversized = F.broadcast(
        df.sparkSession.createDataFrame(collected_keys, oversized.schema)
    )
    small, large = (
        df.join(oversized, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return whole(small).unionByName(in_pieces(large))


def apply_by_window_size(
    df: DataFrame, keys: Sequence[str], whole: Transform, in_pieces: Transform
) -> DataFrame:
    """Call ``apply_by_group_size`` with the group size limit for a plain window."""
    return apply_by_group_size(df, keys, _WINDOW_ROWS, whole, in_pieces)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    states: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Number each group's runs of consecutive rows with equal state, starting at 1.

    ``states`` maps each output column to the expressions that define its state, compared with
    null-safe equality. Using the sort order as the state gives a dense rank, or a row number if
    there are no ties.
    """
    structs = {name: f"struct({', '.join(exprs)})" for name, exprs in states.items()}

    def number_in_slices(rows: DataFrame) -> DataFrame:
        # The hash lets a slice boundary fall between tied rows, which may be most of the group.
        sliced = sorted_slices(rows, [*keys, *order, F.xxhash64(*rows.columns)])
        local_runs = checkpoint(
            _count_changes(sliced, [*keys, "_slice"], ["_row"], structs)
        )
        numbered = local_runs
        for name, state in structs.items():
            # Each boundary splits at most one group, so there are fewer offsets than slices.
            offsets = F.broadcast(_runs_before(local_runs, keys, name, state))
            numbered = (
                numbered.join(offsets, [*keys, "_slice"], "left")
                .withColumn(name, F.expr(f"{name} + coalesce(_runs_before, 0)"))
                .drop("_runs_before")
            )
        return numbered.drop("_slice", "_row")

    def number_in_window(rows: DataFrame) -> DataFrame:
        return _count_changes(rows, keys, order, structs)

    return apply_by_window_size(
        df, keys, number_in_window, number_in_slices
    ).selectExpr(*df.columns, *states)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    state: Sequence[str],
    aggs: Mapping[str, str],
    lead_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per run found by ``number_runs``, with ``run_no`` and the ``state`` columns.

    ``aggs`` are SQL aggregates over each run's rows. ``lead_cols`` maps additional columns to the
    aggregate each takes from the group's next run; they are null for the last run.
    """

    def aggregate_runs(numbered: DataFrame) -> DataFrame:
        agg_exprs = (F.expr(sql).alias(name) for name, sql in aggs.items())
        return numbered.groupBy(*keys, "run_no", *state).agg(*agg_exprs)

    def collapse_in_window(rows: DataFrame) -> DataFrame:
        numbered = _count_changes(
            rows, keys, order, {"run_no": f"struct({', '.join(state)})"}
        )
        run_window = Window.partitionBy(*keys).orderBy("run_no")
        lead_exprs = {
            name: F.lead(agg_col).over(run_window)
            for name, agg_col in lead_cols.items()
        }
        return aggregate_runs(numbered).withColumns(lead_exprs)

    def collapse_in_slices(rows: DataFrame) -> DataFrame:
        runs = checkpoint(
            aggregate_runs(number_runs(rows, keys, order, {"run_no": state}))
        )
        lead_exprs = (f"{agg_col} AS {name}" for name, agg_col in lead_cols.items())
        next_runs = runs.selectExpr(*keys, "run_no - 1 AS run_no", *lead_exprs)
        return runs.join(disable_broadcast(next_runs), [*keys, "run_no"], "left")

    return apply_by_window_size(df, keys, collapse_in_window, collapse_in_slices)


def _count_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    states: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lag_exprs = {
        f"_{name}": F.lag(F.expr(state)).over(window) for name, state in states.items()
    }
    change_counts = {
        name: F.expr(f"count_if(NOT {state} <=> _{name})").over(cumulative_window)
        for name, state in states.items()
    }
    return rows.withColumns(lag_exprs).withColumns(change_counts).drop(*lag_exprs)


def _runs_before(
    local_runs: DataFrame, keys: Sequence[str], name: str, state: str
) -> DataFrame:
    """For each slice that continues a group, count the runs that ended in earlier slices."""
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice)"
    return (
        local_runs.groupBy(*keys, "_slice")
        .agg(
            F.expr(f"max({name}) AS _runs"),
            F.expr(f"min_by({state}, _row) AS _first"),
            F.expr(f"max_by({state}, _row) AS _last"),
        )
        .selectExpr("*", f"int(_first <=> lag(_last) {window_sql}) AS _continued")
        .selectExpr(
            *keys,
            "_slice",
            f"sum(_runs - _continued) {window_sql} - _runs AS _runs_before",
        )
        .filter("_runs_before > 0")
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    aggs: Mapping[str, str],
) -> DataFrame:
    """Add ``aggs``: SQL aggregates over the ``lookback`` rows preceding each row in its group.

    The first order column is a timestamp which, like the keys, must not be null. Rows with the same
    timestamp are excluded from each other's aggregates: all get the values of the first such row.
    """
    time_col, *tie_breakers = order

    def aggregate(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)} "
            f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        )
        return rows.selectExpr(
            "*", *(f"{sql} OVER ({window}) AS {n}" for n, sql in aggs.items())
        )

    def aggregate_in_window(rows: DataFrame) -> DataFrame:
        # This window reuses the first one's partitioning and order, so it adds no shuffle or sort.
        tie_window = Window.partitionBy(*keys, time_col).orderBy(*tie_breakers)
        return aggregate(rows, keys).withColumns(
            {n: F.first(n).over(tie_window) for n in aggs}
        )

    def aggregate_in_blocks(rows: DataFrame) -> DataFrame:
        # Copy each block's last rows into the next as overlap; drop the copies after aggregating.
        own_block = f"_position DIV {_BLOCK_ROWS}"
        blocks = f"explode(sequence({own_block}, (_position + {lookback}) DIV {_BLOCK_ROWS})) AS _block"
        with_overlap = assign_keys(rows, "_position", [*keys, *order]).selectExpr(
            "*", blocks
        )
        aggregated = aggregate(with_overlap, [*keys, "_block"]).filter(
            f"_block = {own_block}"
        )
        first_exprs = (F.min_by(name, "_position").alias(name) for name in aggs)
        first_values = aggregated.groupBy(*keys, time_col).agg(*first_exprs)
        return skew_join(rows, disable_broadcast(first_values), [*keys, time_col])

    return apply_by_window_size(df, keys, aggregate_in_window, aggregate_in_blocks)
