from tests.helpers import counted
from touchline import tables as t
from touchline.plans.silver_load import load_silver
from touchline.silver import market_values, stadiums
from touchline.warehouse import Warehouse


def test_values_and_stadiums_are_read_once_for_merge_and_quarantine(
    spark, odd_dir, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    parse_values = market_values.value_records
    parse_stadiums = stadiums.stadium_records
    monkeypatch.setattr(
        market_values, "value_records", lambda df: parse_values(counted(df, rows_read))
    )
    monkeypatch.setattr(
        stadiums, "stadium_records", lambda df: parse_stadiums(counted(df, rows_read))
    )

    warehouse = Warehouse.working_copy(spark, odd_dir)
    load_silver(warehouse, [t.TEAM_MARKET_VALUES, t.STADIUM_HISTORY, t.QUARANTINE])
    source_dfs = map(warehouse.bronze.read, (t.RAW_CLUB_VALUES, t.RAW_STADIUMS))
    assert rows_read.value == sum(df.count() for df in source_dfs)
