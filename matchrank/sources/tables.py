"""Schemas and readers for the jobs' Parquet input tables, and helpers for writing Parquet output."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchrank.filesystem import PathLike, join_path, check_safe_to_overwrite
from matchrank.scaling.scratch import scratch_folder
from matchrank.sources.conform import conform_games, conform_matchups

# Raw fields that a scorer enters for each game.
GAME_COLUMN_TYPES = {
    "game_date": "STRING",
    "home_conf": "STRING",
    "home_id": "BIGINT",
    "home_team": "STRING",
    "home_pts": "STRING",
    "away_conf": "STRING",
    "away_id": "BIGINT",
    "away_team": "STRING",
    "away_pts": "STRING",
}
GAME_COLUMNS = tuple(GAME_COLUMN_TYPES)
GAME_COLUMNS_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in GAME_COLUMN_TYPES.items()
)

SCHEMAS = {
    "games": f"game_id BIGINT, {GAME_COLUMNS_SCHEMA}, remarks STRING",
    "matchups": (
        "game_id BIGINT, game_date STRING, team1_conf STRING, team1_id BIGINT, team1 STRING, "
        "team2_conf STRING, team2_id BIGINT, team2 STRING, team1_winmargin DOUBLE"
    ),
    "result_feed": (
        "report_id BIGINT, received_at TIMESTAMP, reported_at TIMESTAMP, kind STRING, "
        f"game_id BIGINT, {GAME_COLUMNS_SCHEMA}"
    ),
    "league_files": "league_id BIGINT, file_name STRING, file_text STRING",
    "run_requests": (
        "run_id BIGINT, requested_at TIMESTAMP, model_type STRING, rating_col STRING, "
        "alpha DOUBLE, sos_weight DOUBLE, sos_iters INT"
    ),
}


def read_table(spark: SparkSession, tables_dir: PathLike, table_name: str) -> DataFrame:
    """Read the raw table ``<tables_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        join_path(tables_dir, f"{table_name}.parquet")
    )


def load_games(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Load the full games table with canonical columns and parsed scores."""
    return conform_games(read_table(spark, tables_dir, "games"), keep_originals=False)


def load_matchups(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Load the full matchups table with canonical columns."""
    return conform_matchups(
        read_table(spark, tables_dir, "matchups"), keep_originals=False
    )


def resolve_output_dir(spark: SparkSession, out_dir: PathLike | None) -> str:
    """Return ``out_dir``, or a new directory in shared scratch space if none is given."""
    return scratch_folder(spark, "output") if out_dir is None else join_path(out_dir)


def store(
    df: DataFrame, path: PathLike, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back. ``options`` are passed to the writer."""
    # Rebalancing limits each partition to a few files while still splitting skewed partitions.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        output_df.write.mode("overwrite").options(**options).partitionBy(*partition_by)
    )
    writer.parquet(check_safe_to_overwrite(df.sparkSession, path))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(join_path(path))
        .select(*df.columns)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's coefficients.

    Converting through Arrow embeds the rows in the query plan, which avoids starting a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
