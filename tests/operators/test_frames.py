from tests.helpers import rows
from touchline.operators.frames import create_literal_df, repartition_for_parsing


def test_repartition_for_parsing_shuffles_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(0, 100, 1, 1)
    partitioned_df = spark.range(0, 100, 1, cores)
    assert (
        repartition_for_parsing(single_partition_df, "id").rdd.getNumPartitions()
        == cores
    )
    assert rows(repartition_for_parsing(single_partition_df, "id")) == rows(
        single_partition_df
    )
    assert repartition_for_parsing(partitioned_df, "id") is partitioned_df


def test_create_literal_df(spark):
    records = [{"name": "it's", "n": None}, {"name": "b", "n": 2**40}]
    schema = "name string, n bigint"
    assert rows(create_literal_df(spark, records, schema)) == [
        ("b", 2**40),
        ("it's", None),
    ]
    assert rows(create_literal_df(spark, [], schema)) == []
