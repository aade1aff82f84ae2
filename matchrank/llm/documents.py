"""Select the id and text columns from a documents table, and join operator results back to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, length, struct, xxhash64

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
ROW_KEY = ("doc_id", "text_hash")

_BITMAP_WORDS = 1 << 20


def select_id_and_text(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Select ``doc_id`` and ``text``. With ``carry``, also pass all columns except the text through in a ``carried`` struct."""
    columns = [
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    ]
    if carry:
        passthrough_cols = [
            _quoted_col(name).alias(f"c{index}")
            for index, name in enumerate(docs.columns)
            if name.lower() != "text"
        ]
        columns.append(struct(*passthrough_cols).alias("carried"))
    return docs.select(*columns)


def with_text_hash(df: DataFrame) -> DataFrame:
    """Add the ``text_hash`` column used in :data:`ROW_KEY`."""
    return df.withColumn("text_hash", xxhash64("text"))


def join_results(df: DataFrame, results_df: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results_df``, which has one row per :data:`ROW_KEY`, to ``df``, which has ``doc_id`` and ``text``.

    Including the id in the key spreads duplicate texts across partitions. Spark splits any partition that is
    still skewed by duplicate rows.
    """
    renamed_df = results_df.withColumnsRenamed({name: f"_{name}" for name in ROW_KEY})
    join_condition = expr("doc_id <=> _doc_id AND text_hash = _text_hash")
    return (
        with_text_hash(df)
        .join(renamed_df, join_condition, how)
        .drop("_doc_id", "_text_hash")
    )


def join_sparse_results(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Run :func:`join_results` as an inner join, for a materialised ``results_df`` covering a small part of ``df``.

    A broadcast bitmap of the results' text hashes filters out most unmatched rows before the shuffle. The bitmap
    has a fixed number of words, so a very large result set only raises its false positive rate.
    """
    word_index = expr(f"pmod(shiftright(text_hash, 6), {_BITMAP_WORDS}) AS _word")
    bit_mask = "shiftleft(1L, int(text_hash & 63))"
    bitmap_df = broadcast(
        results_df.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    )
    candidates_df = (
        with_text_hash(df)
        .select("*", word_index)
        .join(bitmap_df, "_word")
        .filter(f"_bits & {bit_mask} != 0")
    )
    return join_results(candidates_df.select(*df.columns), results_df, "inner")


def restore_columns(df: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """Restore the columns of ``docs`` from the ``carried`` struct in ``df``, using the new ``text``.

    An int or bigint ``n_chars`` column is recomputed as the length of the new text.
    """
    columns = []
    for index, (name, sql_type) in enumerate(docs.dtypes):
        if name.lower() == "text":
            columns.append(text.alias(name))
        elif name == "n_chars" and sql_type in ("int", "bigint"):
            columns.append(length(text).cast(sql_type).alias(name))
        else:
            columns.append(col("carried")[f"c{index}"].alias(name))
    return df.select(*columns)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
