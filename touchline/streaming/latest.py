"""Track a stream's latest row per key in Spark's state store and retract superseded rows."""

import pickle
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Adjacent IDs tend to arrive together, so bucket them into one state store entry.
_IDS_PER_STATE_ENTRY = 1024

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def track_latest_changes(
    df: DataFrame, entity: str, order_by: Sequence[str], slot: str = "0"
) -> DataFrame:
    """Track the latest row, ranked by ``order_by``, for each (``entity``, ``slot``) key.

    All three take integer SQL expressions; nulls rank lowest in ``order_by``. To support
    incremental aggregation, each batch emits new latest rows with ``weight`` 1 and retracts
    superseded rows with -1. Unchanged latest rows in an updated entity's other slots are emitted
    with 0. State is read only for entities in the batch, and map-side deduplication means each
    task shuffles only a few rows per key.
    """
    rank_exprs = (
        f"coalesce(bigint({expr}), {-(2**63)}L) AS rank_{i}"
        for i, expr in enumerate(order_by)
    )
    serialized_df = df.select(
        *map(F.expr, (f"{entity} AS entity", f"{slot} AS slot", *rank_exprs)),
        F.to_json(F.struct(*df.columns), _JSON_OPTIONS).alias("row"),
        F.expr(f"{entity} DIV {_IDS_PER_STATE_ENTRY} AS entry"),
    )
    changes_df = (
        serialized_df.mapInPandas(_deduplicate_chunks, serialized_df.schema)
        .groupBy("entry")
        .applyInPandasWithState(
            _update_state,
            outputStructType="row string, weight int",
            stateStructType="leaders binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return changes_df.select(
        F.inline(F.array(F.from_json("row", df.schema, _JSON_OPTIONS))), "weight"
    )


def _deduplicate_chunks(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in chunks:
        sorted_chunk = chunk.sort_values(
            [name for name in chunk if name.startswith("rank_")]
        )
        yield sorted_chunk.drop_duplicates(["entity", "slot"], keep="last")


def _update_state(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = pickle.loads(zlib.decompress(state.get[0])) if state.exists else {}
    new_state = dict(old_state)
    for chunk in chunks:
        for entity, slot, *ranks, row, _ in zip(
            *(chunk[name].tolist() for name in chunk)
        ):
            if (entity, slot) not in new_state or ranks > new_state[entity, slot][0]:
                new_state[entity, slot] = ranks, row

    changed_keys = {
        key for key, latest in new_state.items() if latest is not old_state.get(key)
    }
    if changed_keys:
        state.update((zlib.compress(pickle.dumps(new_state), 1),))
        entities = {entity for entity, _ in changed_keys}
        retractions = [
            (old_state[key][1], -1) for key in changed_keys if key in old_state
        ]
        latest_rows = [
            (row, int(key in changed_keys))
            for key, (_, row) in new_state.items()
            if key[0] in entities
        ]
        yield pd.DataFrame(retractions + latest_rows, columns=["row", "weight"])
