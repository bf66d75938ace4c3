"""Bucketed joins that perform several lookups with a single shuffle of the wide rows.

Rows in one group, such as a league season, reference few dimension rows. Those are looked up
separately and joined back as one small map per bucket (``_bundle``), shared by every role. Large
groups are split into many buckets, so map and task sizes do not grow with the data. The output
is clustered by bucket, which is also the best order for compression and aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import disable_broadcast
from touchline.operators.key_set import KeySet
from touchline.operators.keys import assign_keys
from touchline.scratch import stage

# Maximum rows in an unsplit group, and target rows per bucket when a larger group is split.
_WHOLE_GROUP_ROWS = 1024
_PIECE_ROWS = 128

_MAX_BROADCAST_GROUPS = 1_000_000


class Buckets:
    """Assigns the rows of a stored table, or any subset of them, to buckets.

    Rows with equal ``group_cols`` share a bucket. Large groups are salted with a hash of
    ``salt_cols``, which should distinguish the group's rows and include the lookup keys.
    """

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], salt_cols: Sequence[str]
    ) -> None:
        self._group = F.xxhash64(*group_cols)
        self._apart = F.xxhash64(*salt_cols)
        large_groups = stage(
            rows.groupBy(self._group.alias("_group"))
            .count()
            .filter(f"count > {_WHOLE_GROUP_ROWS}")
            .selectExpr("_group", f"count DIV {_PIECE_ROWS} AS _pieces")
        )
        self._large = (
            F.broadcast(large_groups)
            if large_groups.count() <= _MAX_BROADCAST_GROUPS
            else large_groups
        )
        self._rows = rows

    @property
    def rows(self) -> DataFrame:
        """All rows of the table with their bucket IDs."""
        return self.label(self._rows)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the bucket ID column ``_bundle``."""
        salt = F.pmod(self._apart, F.coalesce("_pieces", F.lit(1)))
        return (
            rows.withColumn("_group", self._group)
            .join(self._large, "_group", "left")
            .select(*rows.columns, F.xxhash64("_group", salt).alias("_bundle"))
        )


class KeyedBuckets(Buckets):
    """Buckets that co-locate all rows of a ``key``, so each key can be resolved within its bucket.

    A key that spans several groups or salt values, or has too many rows, is isolated in its own bucket.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        salt_cols: Sequence[str],
        key: Sequence[str],
    ) -> None:
        super().__init__(rows, group_cols, salt_cols)
        needs_isolation = F.expr(
            f"min(_bundle) < max(_bundle) OR count(*) > {_WHOLE_GROUP_ROWS} AS _strays"
        )
        flagged_keys = super().label(rows).groupBy(*key).agg(needs_isolation)
        self._key = key
        self._strays = KeySet(flagged_keys.filter("_strays").select(*key))

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the bucket ID column ``_bundle``."""
        return self._label_both(self._strays.outside(rows), self._strays.within(rows))

    def gather(
        self, rows: DataFrame, pre_reduce: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add bucket IDs and repartition by them, first applying ``pre_reduce`` to isolated keys."""
        isolated_df = pre_reduce(self._strays.within(rows))
        return self._label_both(self._strays.outside(rows), isolated_df).repartition(
            "_bundle"
        )

    def _label_both(self, grouped_df: DataFrame, isolated_df: DataFrame) -> DataFrame:
        isolated_df = isolated_df.withColumn("_bundle", F.xxhash64(*self._key))
        return super().label(grouped_df).unionByName(isolated_df)


def join_roles_in_buckets(
    rows: DataFrame, dimension: DataFrame, key: str, roles: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Left-join a role-playing dimension to bucketed rows, like ``join_roles``.

    ``dimension`` must be unique by ``_bundle`` and ``key``. ``roles`` maps each role to the
    dimension columns to select for it.
    """
    value_cols = dict.fromkeys(name for names in roles.values() for name in names)
    entries = F.collect_list(F.struct(key, F.struct(*value_cols)))
    lookup_maps = dimension.filter(F.isnotnull(key)).groupBy("_bundle")
    lookup_maps = lookup_maps.agg(F.map_from_entries(entries).alias("_members"))
    lookup_exprs = (
        f"_members[{r}_{key}].{c} AS {r}_{c}"
        for r, names in roles.items()
        for c in names
    )
    joined = rows.join(disable_broadcast(lookup_maps), "_bundle", "left")
    return joined.selectExpr("* EXCEPT (_bundle, _members)", *lookup_exprs)


def assign_keys_in_buckets(
    rows: DataFrame, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Apply ``assign_keys`` to bucketed rows, globally sorting only the ``order_by`` columns.

    The generated keys are collected per bucket and assigned to its rows in the same order.
    """
    keys_per_bucket = (
        assign_keys(rows.select("_bundle", *order_by), name, order_by)
        .repartition("_bundle")
        .groupBy("_bundle")
        .agg(F.sort_array(F.collect_list(name)).alias("_numbers"))
    )
    return (
        rows.withColumn(
            "_turn",
            F.row_number().over(Window.partitionBy("_bundle").orderBy(*order_by)),
        )
        .join(disable_broadcast(keys_per_bucket), "_bundle", "left")
        .selectExpr(f"_numbers[_turn - 1] AS {name}", *rows.columns)
    )
