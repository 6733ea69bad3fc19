"""Salted joins for skewed data, where a hot key, such as an exchange's wallet, has a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

SALT = "_salt"

# Keys with at most this many rows are small enough for a single task.
HOT_KEY_ROWS = 20_000

# Salt at most this many of the largest keys, or one per shuffle partition if that is more. Every other
# key then has fewer rows than an average partition, and is joined without salting.
HEAVIEST_KEYS = 1_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 200

# Salts per shuffle partition, shared by all hot keys. This bounds row replication.
_SALTS_PER_PARTITION = 8


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SaltedJoin:
    """Salts the hot keys on the skewed side of a join, and replicates the lookup side to match.

    Keys are identified by hash, so a collision only salts a key unnecessarily.
    """

    keys: tuple[str, ...]
    key_types: tuple[str, ...]
    salts_by_hash: Mapping[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys on the skewed side by sampling its join keys.

        The sample affects only how rows are distributed across tasks. Every row is still joined.
        """
        fraction = min(1.0, _SAMPLED_ROWS / HOT_KEY_ROWS)
        counts = (
            rows.select(xxhash64(*keys).alias("hash"))
            .sample(fraction, seed=0)
            .groupBy("hash")
            .count()
        )
        hot_keys = counts.filter(col("count") > HOT_KEY_ROWS * fraction)
        num_partitions = get_shuffle_partitions(rows)
        counts_by_hash = dict(
            hot_keys.orderBy(desc("count"), "hash").take(
                max(HEAVIEST_KEYS, num_partitions)
            )
        )

        target_rows_per_salt = sum(counts_by_hash.values()) / (
            _SALTS_PER_PARTITION * num_partitions
        )
        rows_per_salt = max(target_rows_per_salt, HOT_KEY_ROWS * fraction / 8)
        salts_by_hash = {
            key_hash: math.ceil(count / rows_per_salt)
            for key_hash, count in counts_by_hash.items()
        }
        return cls(
            tuple(keys), tuple(dict(rows.dtypes)[key] for key in keys), salts_by_hash
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the outputs of `spread` and `repeat`."""
        return [*self.keys, SALT] if self.salts_by_hash else list(self.keys)

    def spread(self, skewed_df: DataFrame) -> DataFrame:
        """Salt each row by hashing its values and, to separate duplicate rows, its input partition ID.

        Neither input is random, so a retried task produces the same salts.
        """
        if not self.salts_by_hash:
            return skewed_df
        row_hash = F.hash(spark_partition_id(), *skewed_df.columns)
        return skewed_df.withColumn(SALT, pmod(row_hash, self._salts_of_key()))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.salts_by_hash:
            return lookup_df
        return lookup_df.withColumn(
            SALT, explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return the same rows as `skewed_df.join(lookup_df, keys, how)`, for inner and all left join types."""
        return (
            self.spread(skewed_df)
            .join(self.repeat(lookup_df), self.join_keys, how)
            .drop(SALT)
        )

    def _salts_of_key(self) -> Column:
        # Cast first: equal keys of different types, such as int and bigint, would hash differently.
        typed_keys = ", ".join(
            f"try_cast({key} AS {dtype})"
            for key, dtype in zip(self.keys, self.key_types)
        )
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.salts_by_hash)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.salts_by_hash.items()
        )
        return expr(
            f"if(xxhash64({typed_keys}) IN ({hashes}), map({map_entries})[xxhash64({typed_keys})], 1)"
        )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with only a few rows per key."""
    if _will_be_broadcast(lookup_df):
        return skewed_df.join(lookup_df, list(keys), how)
    return SaltedJoin.measure(skewed_df, keys).join(skewed_df, lookup_df, how)


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Check the size estimate against Spark's broadcast threshold. A broadcast join needs no shuffle or salting."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
