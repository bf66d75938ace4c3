"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave one intact, shifted by at most k positions
(Li et al., "Pass-Join", 2011), so only strings that share a segment need comparing. A frequent
segment such as "wanderers" produces an oversized bucket. Its strings have the segment removed,
which preserves their distances, and the remainders are split again until every bucket is small
or the remainders are too short to split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import union_all
from touchline.operators.joins import skew_join
from touchline.scratch import stage, staged

# A bucket is split again if it would produce more than this many candidate pairs per member.
_PAIRS_PER_MEMBER = 64


def edit_distance_join(probes: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Join two single-column DataFrames on a Levenshtein distance of at most ``limit``.

    Returns distinct pairs with both columns and their ``distance`` in code points.
    """
    (probe_col,), (target_col,) = probes.columns, targets.columns
    pending = union_all(
        rows.selectExpr(
            f"{is_probe} AS is_probe", f"{c} AS text", f"{c} AS rest", "0L AS bucket"
        )
        for rows, c, is_probe in [
            (probes, probe_col, True),
            (targets, target_col, False),
        ]
    ).filter("text IS NOT NULL")
    final_buckets = []
    while True:
        with staged(_split_buckets(pending, limit)) as split_df:
            buckets = stage(_filter_candidate_buckets(split_df, limit))
        final_buckets.append(buckets.filter("NOT is_crowded"))
        pending = buckets.filter("is_crowded")
        if pending.isEmpty():
            break
    bucketed_df = union_all(final_buckets)
    candidates = skew_join(
        bucketed_df.filter("NOT is_probe").selectExpr(
            "bucket", f"text AS {target_col}"
        ),
        bucketed_df.filter("is_probe").selectExpr("bucket", f"text AS {probe_col}"),
        ["bucket"],
        "inner",
    )
    distance = F.levenshtein(probe_col, target_col, limit).alias("distance")
    return (
        candidates.select(probe_col, target_col, distance)
        .filter("distance >= 0")
        .distinct()
    )


def _segment_positions_sql(limit: int, max_offset: int) -> str:
    """Return SQL for each segment's possible ``shift`` and length difference (``growth``).

    Both are at most ``max_offset`` in either direction.
    """
    offsets = range(-max_offset, max_offset + 1)
    positions = [
        f"named_struct('segment', {segment}, 'growth', {length_diff}, 'shift', {shift})"
        for segment in range(limit + 1)
        for length_diff in offsets
        for shift in offsets
        # At least one intact segment has, on each side, no more edits than segments on that side.
        if abs(shift) <= segment and abs(length_diff - shift) <= limit - segment
    ]
    return f"array({', '.join(positions)})"


def _split_buckets(rows: DataFrame, limit: int) -> DataFrame:
    """Emit a row per candidate segment, removing it from ``rest`` and hashing it into ``bucket``."""
    positions = f"IF(is_probe, {_segment_positions_sql(limit, limit)}, {_segment_positions_sql(limit, 0)})"
    return (
        rows.selectExpr("is_probe", "text", "rest", "bucket", f"inline({positions})")
        .selectExpr(
            "*",
            "length(rest) - growth AS size",
            f"int(segment * size DIV {limit + 1}) + shift AS start",
            f"int((segment + 1) * size DIV {limit + 1}) + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "is_probe",
            "text",
            "concat(left(rest, start), substr(rest, stop + 1)) AS rest",
            "xxhash64(bucket, size, segment, substr(rest, start + 1, stop - start)) AS bucket",
        )
    )


def _filter_candidate_buckets(rows: DataFrame, limit: int) -> DataFrame:
    """Keep buckets that contain both probes and targets, and flag those to split again."""
    bucket_stats = (
        rows.groupBy("bucket")
        .agg(
            F.expr("count_if(is_probe) AS probes"),
            F.expr("count_if(NOT is_probe) AS targets"),
            F.expr("max(length(rest)) FILTER (WHERE NOT is_probe) AS uncut"),
        )
        .filter("probes > 0 AND targets > 0")
        .selectExpr(
            "bucket",
            f"uncut > {limit} AND probes / (probes + targets) * targets > {_PAIRS_PER_MEMBER} "
            "AS is_crowded",
        )
    )
    return skew_join(rows, bucket_stats, ["bucket"], "inner")
