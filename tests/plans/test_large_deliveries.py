from tests.helpers import (
    document,
    create_df,
    raw_match,
    rows,
    settings,
    get_shuffled_columns,
)
from touchline import tables as t
from touchline.operators import key_set
from touchline.plans import silver_load
from touchline.scratch import stage
from touchline.warehouse import Warehouse


def test_large_batch_filters_stored_documents_without_shuffling_them(
    spark, monkeypatch
):
    warehouse, shuffles = Warehouse.scratch(spark), []

    def load_batch(raw_rows):
        with warehouse.bronze.publish() as bronze:
            bronze.append(
                t.RAW_MATCHES, create_df(spark, t.RAW_MATCHES.schema, raw_rows)
            )
        return silver_load.load_silver(warehouse, [t.MATCHES]).read(t.MATCHES)

    load_batch(raw_match(n, document(n)) for n in range(1, 201))
    # A filter this small saturates, so most unchanged matches pass as false positives.
    monkeypatch.setattr(key_set, "_MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(key_set, "_MAX_FILTER_WORDS", 2)
    monkeypatch.setattr(
        silver_load,
        "stage",
        lambda df: shuffles.extend(get_shuffled_columns(df)) or stage(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = load_batch(
            raw_match(200 + n, document(n, goals=(0, 1))) for n in range(2, 201, 2)
        )

    assert rows(matches_df.select("match_id", "result")) == [
        (n, "AH"[n % 2]) for n in range(1, 201)
    ]
    assert shuffles and not any("raw_record" in columns for columns in shuffles)
