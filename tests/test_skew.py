"""Tests for selecting which join keys to salt."""

from pyspark.sql.functions import col

from tokenledger.operators import skew


def test_salts_all_keys_above_average_partition_size_without_losing_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(skew, "HEAVIEST_KEYS", 2)
    num_keys = skew.get_shuffle_partitions(spark.range(0)) - 1
    large_df = spark.range(100 * num_keys).withColumn("key", col("id") % num_keys)

    salted_join = skew.SaltedJoin.measure(large_df, ["key"])
    assert (
        len(salted_join.salts_by_hash) == num_keys
        and min(salted_join.salts_by_hash.values()) > 1
    )
    joined_df = salted_join.join(large_df, spark.range(num_keys).toDF("key"))
    assert sorted(row.id for row in joined_df.collect()) == list(range(100 * num_keys))
