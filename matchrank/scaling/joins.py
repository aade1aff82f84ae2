"""Joins that handle skewed keys.

A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, which avoids the shuffle and
therefore any skew. Larger tables use a salted shuffle join: the rows of each hot key are spread
across many salts, and the table's rows for that key are replicated once per salt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from matchrank.scaling.scratch import materialize

Keys = Sequence[Column | str]

# Approximate row count at which a key is considered hot.
HOT_KEY_SETTING = "spark.matchrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

_MAX_SALTED_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100
_BITMAP_WORDS = 2**19


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated ``df`` unless its input is already small enough to broadcast.

    Spark estimates such a DataFrame to be as large as its input, and would shuffle the other side of a join
    before learning its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


@dataclass(frozen=True)
class Salting:
    """The hot key hashes for one side of a join, and the number of salts per hot key."""

    hot_hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def detect(cls, df: DataFrame, *key_sets: Keys) -> Salting:
        """Detect hot keys by sampling. The estimate affects only load balancing, not the join result.

        Only the most frequent keys are salted. Any other key accounts for less than half an average
        partition, or less than 0.1% of the rows.
        """
        num_partitions = shuffle_partitions(df)
        hot_key_threshold = int(
            df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        min_samples = min(hot_key_threshold, _SAMPLES_PER_HOT_KEY)
        hot_keys = (
            df.select(array(*[xxhash64(*keys) for keys in key_sets]).alias("hashes"))
            .sample(fraction=min_samples / hot_key_threshold, seed=0)
            .select(explode("hashes").alias("hash"))
            .groupBy("hash")
            .count()
            .filter(col("count") >= min_samples)
            .orderBy(desc("count"))
            .take(min(2 * num_partitions, _MAX_SALTED_KEYS))
        )
        return cls(tuple(row.hash for row in hot_keys), num_partitions)

    def one_salt(self, df: DataFrame, keys: Keys) -> Column:
        """Return the salt expression for ``df``, the skewed side of the join.

        The salt is derived from the row's integer columns and partition id, which spreads even identical rows.
        Unlike a random number or a sum of doubles, both are deterministic across task retries.
        """
        if not self.hot_hashes:
            return lit(0)
        integer_cols = [
            f"`{field.name}`"
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        salt = pmod(
            F.hash(*keys, *integer_cols).cast("bigint") + spark_partition_id(),
            lit(self.salts),
        )
        return when(self._is_hot(keys), salt).otherwise(0)

    def every_salt(self, keys: Keys) -> Column:
        """Return the salt expression for the other side of the join, replicating hot key rows once per salt."""
        if not self.hot_hashes:
            return lit(0)
        return explode(
            sequence(lit(0), when(self._is_hot(keys), self.salts - 1).otherwise(0))
        )

    def _is_hot(self, keys: Keys) -> Column:
        return xxhash64(*keys).isin(*self.hot_hashes)


@dataclass(frozen=True)
class JoinStrategy:
    """A broadcast or salted shuffle join. Iterative jobs choose once and reuse it for every version of a table."""

    broadcast: bool
    salting: Salting = Salting()

    @classmethod
    def choose(
        cls, df: DataFrame, lookup_df: DataFrame, *key_sets: Keys
    ) -> JoinStrategy:
        """Broadcast ``lookup_df`` if it is small enough, otherwise salt the hot keys of ``df``."""
        if fits_broadcast(lookup_df):
            return cls(broadcast=True)
        return cls(broadcast=False, salting=Salting.detect(df, *key_sets))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keys_by_prefix: Mapping[str, Keys] | None = None,
    how: str = "left",
    strategy: JoinStrategy | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``df`` with the non-key columns of ``lookup_df``, which must be unique on ``keys``.

    ``keys_by_prefix`` maps an output column prefix to the expressions on ``df`` that match ``keys``,
    with one join per prefix. The default is a single join on the same key names with no prefix.
    Added columns replace existing columns of the same name. Key comparison is null-safe.
    If ``df`` is the result of other joins, pass the ``base`` table that its keys come from, so that
    hot keys can be detected without running those joins.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    key_types = [lookup_df.schema[key].dataType for key in keys]
    # Equal keys produce the same hash only if they have the same type.
    typed_keys_by_prefix = {
        prefix: [
            _to_column(key).cast(key_type)
            for key, key_type in zip(key_exprs, key_types, strict=True)
        ]
        for prefix, key_exprs in (keys_by_prefix or {"": keys}).items()
    }
    strategy = strategy or JoinStrategy.choose(
        df if base is None else base, lookup_df, *typed_keys_by_prefix.values()
    )
    left_keys, right_keys = (
        [f"_{alias}_key{index}" for index in range(len(keys))]
        for alias in ("row", "table")
    )
    conditions = [
        f"{left_key} <=> {right_key}"
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    if strategy.salting.hot_hashes:
        conditions.append("_row_salt = _table_salt")
    lookup_df = lookup_df.select(*keys, *value_cols)
    if strategy.broadcast:
        lookup_df = F.broadcast(lookup_df)
    for prefix, typed_keys in typed_keys_by_prefix.items():
        output_cols = [prefix + name for name in value_cols]
        right_df = lookup_df.toDF(*right_keys, *output_cols)
        df = df.withColumns(dict(zip(left_keys, typed_keys, strict=True))).drop(
            *output_cols
        )
        if strategy.salting.hot_hashes:
            df = df.withColumn("_row_salt", strategy.salting.one_salt(df, left_keys))
            right_df = right_df.withColumn(
                "_table_salt", strategy.salting.every_salt(right_keys)
            )
        df = df.join(right_df, expr(" AND ".join(conditions)), how)
        df = df.drop(*left_keys, *right_keys, "_row_salt", "_table_salt")
    return df


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, handling hot keys on either or both sides."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    left_salting = Salting.detect(left, keys)
    right_salting = Salting.detect(right, keys)
    left = left.withColumn("_left_salt", left_salting.one_salt(left, keys))
    right = right.withColumn("_right_salt", right_salting.one_salt(right, keys))
    left = left.withColumn("_right_salt", right_salting.every_salt(keys))
    right = right.withColumn("_left_salt", left_salting.every_salt(keys))
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches of ``keys_df`` on ``key``.

    The keys are hashed into a fixed-size broadcast bitmap (a single-hash Bloom filter). Collisions cause false
    positives, so the first result still needs an exact check. Both key columns must have the same type.
    """
    word_index = f"shiftrightunsigned(xxhash64({key}), 6) & {_BITMAP_WORDS - 1}"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = F.broadcast(
        keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    is_bit_set = expr(f"({word_index}) = _word AND (_bits & {bit_mask}) != 0")
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )


def _to_column(key: Column | str) -> Column:
    return col(key) if isinstance(key, str) else key
