"""Row numbering, top-N selection and medians for groups of any size.

A plain ``row_number`` window sorts each group in a single task, and a ranking of all teams is a single group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from matchrank.scaling.joins import materialize_if_large
from matchrank.scaling.scratch import materialize

_TOP_N_BUCKETS = 256


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based BIGINT row number ``output_col`` within each ``by`` group, sorted by ``order_by``.

    Rows are range-partitioned and numbered within each partition. Each group's numbers are then offset
    by its row count in preceding partitions, so the only window processes one row per group and
    partition. The sorted data is materialized because range boundaries are sampled and would differ
    between evaluations.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
        "_all": lit(0),
    }
    group_cols = list(by) or ["_all"]
    sorted_df = materialize(df.orderBy(*by, *order_by).withColumns(position_cols))
    # Wrap the group columns in a struct to make the join null-safe.
    sorted_df = sorted_df.withColumn("_group", struct(*group_cols))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("size").over(preceding_window), lit(0))
    offsets_df = (
        sorted_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("size"), F.min("_position").alias("start"))
        .withColumn("_group", struct(*group_cols))
        .select(
            "_group", "_slice", (preceding_count - col("start") + 1).alias("_shift")
        )
    )
    # Without groups there is one offset per shuffle partition, regardless of the row count.
    offsets_df = materialize_if_large(offsets_df) if by else broadcast(offsets_df)
    row_number = col("_position") + col("_shift")
    return sorted_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def top_rows(
    df: DataFrame,
    n: int,
    rank_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str],
) -> DataFrame:
    """Return the top ``n`` rows of each ``by`` group, sorted by ``order_by``, with their rank in ``rank_col``.

    A local top-N is computed for each bucket of partitions first, so the final ranking processes a bounded
    number of rows per group.
    """

    def select_top_n(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= n)

    bucketed_df = df.withColumn("_lane", spark_partition_id() % _TOP_N_BUCKETS)
    return select_top_n(select_top_n(bucketed_df, [*by, "_lane"]), by).drop("_lane")


def count_below(bounds: Sequence[int], column: str) -> Column:
    """Count the ascending ``bounds`` that are less than the BIGINT ``column``, using binary search."""
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in bounds)})"
    steps_sql = f"array({', '.join(str(1 << bit) for bit in reversed(range(len(bounds).bit_length())))})"
    return expr(
        f"aggregate({steps_sql}, 0, (low, step) -> if(get({bounds_sql}, low + step - 1) < {column}, low + step, low))"
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of the non-null values in ``column``, or None if there are none.

    Spark's built-in ``median`` collects all distinct values in one task. This instead range-partitions the
    value counts and computes cumulative counts within each partition.
    """
    counts_df = (
        df.filter(col(column).isNotNull()).groupBy(col(column).alias("value")).count()
    )
    sorted_df = materialize(
        counts_df.orderBy("value").withColumn("slice", spark_partition_id())
    )
    partition_sizes = dict(sorted_df.groupBy("slice").sum("count").collect())
    if not partition_sizes:
        return None
    *offsets, total = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)), initial=0
    )
    running_count = lit(offsets)[col("slice")] + F.sum("count").over(
        Window.partitionBy("slice").orderBy("value")
    )
    middle_exprs = [
        f"min(value) FILTER (WHERE reached >= {rank})"
        for rank in ((total + 1) // 2, total // 2 + 1)
    ]
    lower, upper = (
        sorted_df.withColumn("reached", running_count).selectExpr(*middle_exprs).first()
    )
    return lower / 2 + upper / 2
