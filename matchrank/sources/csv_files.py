"""Read and write game and matchup CSV files with a header row.

A path may be a single file or a directory of files with the same header. Files of any size are split across tasks,
regardless of cell contents. Lines containing only spaces and tabs are skipped, missing cells are null and extra
cells are ignored. An unterminated quote raises an error.
"""

import csv
import io
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    raise_error,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from matchrank.filesystem import PathLike, join_path, exists, check_safe_to_overwrite
from matchrank.functions.csv_text import cell_text, split_raw_cells
from matchrank.functions.text import blank_as_null
from matchrank.sources.conform import conform
from matchrank.sources.csv_records import first_record, read_records
from matchrank.sources.roles import (
    ENTRY_ORDER,
    GAME_DETAIL_ROLES,
    GAME_ROLES,
    MATCHUP_DETAIL_ROLES,
    MATCHUP_FILES,
    MATCHUP_ROLES,
    NO_MATCHUP_FILE_MESSAGE,
    RESULTS_FILE,
    Role,
    resolve_roles,
)
from matchrank.sources.tables import SCHEMAS, store

# RFC 4180 quoting. By default, Spark trims cells and treats backslashes as escapes.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_ID = 2**63 - 1

# Roles whose name and kind differ in the stored tables.
_TABLE_ROLE_OVERRIDES = {
    "home_score": {"name": "home_pts", "kind": "text"},
    "away_score": {"name": "away_pts", "kind": "text"},
    "match_id": {"name": "game_id", "kind": "id"},
}


def read_games(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read a results file, adding the canonical columns and ``entry_order`` to the source columns.

    Entry order follows the game id. Games with a non-numeric id sort last, in file order.
    """
    return _read_games(spark, path, GAME_ROLES)


def read_matchups(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read a matchup file, adding the canonical columns to the source columns. The match id stays a string."""
    return _read_conformed_csv(
        spark, join_path(path), "matchup file", MATCHUP_ROLES + MATCHUP_DETAIL_ROLES
    ).drop(ENTRY_ORDER)


def import_tables(
    spark: SparkSession, data_dir: PathLike, tables_dir: PathLike
) -> None:
    """Import the results file and optional matchup file in ``data_dir`` as the jobs' input tables.

    Scores are left unparsed. If the results have no team ids, both tables use team name hashes as surrogate keys.
    Games and matchups with a non-numeric id use their ``entry_order`` as the id.
    """
    games = _read_games(
        spark, join_path(data_dir, RESULTS_FILE), _to_table_roles(GAME_ROLES)
    )
    has_ids = {"home_id", "away_id"} <= set(games.columns)
    _write_input_table(
        games,
        tables_dir,
        "games",
        {} if has_ids else {"home_id": "home_team", "away_id": "away_team"},
    )
    if any(exists(spark, join_path(data_dir, name)) for name in MATCHUP_FILES):
        roles = _to_table_roles(MATCHUP_ROLES + MATCHUP_DETAIL_ROLES)
        matchups = _with_entry_order_from_id(
            _read_conformed_csv(
                spark, find_matchup_file(spark, data_dir), "matchup file", roles
            )
        )
        _write_input_table(
            matchups,
            tables_dir,
            "matchups",
            {} if has_ids else {"team1_id": "team1", "team2_id": "team2"},
        )


def find_matchup_file(
    spark: SparkSession, data_dir: PathLike, file_name: str | None = None
) -> str:
    """Return the path of ``file_name`` if given, otherwise of the first default matchup file in ``data_dir``."""
    if file_name:
        return join_path(data_dir, file_name)
    existing_paths = (
        path
        for name in MATCHUP_FILES
        if exists(spark, path := join_path(data_dir, name))
    )
    if matchup_path := next(existing_paths, None):
        return matchup_path
    raise FileNotFoundError(f"{join_path(data_dir)}: {NO_MATCHUP_FILE_MESSAGE}")


def write_csv(df: DataFrame, path: PathLike) -> None:
    """Overwrite ``path`` with a directory of CSV files with headers. All strings round-trip exactly."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(
        check_safe_to_overwrite(df.sparkSession, path)
    )


def read_headers(spark: SparkSession, path: PathLike) -> list[str]:
    """Read the header row verbatim; Spark's own header handling renames duplicate columns."""
    return next(
        csv.reader(io.StringIO(first_record(spark, join_path(path)), newline="")), [""]
    )


def _to_table_roles(roles: Sequence[Role]) -> list[Role]:
    return [replace(role, **_TABLE_ROLE_OVERRIDES.get(role.name, {})) for role in roles]


def _write_input_table(
    df: DataFrame, tables_dir: PathLike, table_name: str, ids_from_names: dict[str, str]
) -> None:
    id_exprs = {"game_id": col(ENTRY_ORDER)}
    for id_col, name_col in ids_from_names.items():
        id_exprs[id_col] = when(
            blank_as_null(col(name_col)).isNotNull(), xxhash64(name_col)
        )
    schema = StructType.fromDDL(SCHEMAS[table_name])
    filled_df = df.withColumns(
        {name: lit(None) for name in schema.names if name not in df.columns} | id_exprs
    )
    typed_df = filled_df.select(
        *[col(field.name).cast(field.dataType) for field in schema]
    )
    # High-cardinality team names overflow Parquet's dictionary encoding, and the default codec compresses them poorly.
    store(typed_df, join_path(tables_dir, f"{table_name}.parquet"), compression="zstd")


def _read_games(
    spark: SparkSession, path: PathLike, roles: Sequence[Role]
) -> DataFrame:
    return _with_entry_order_from_id(
        _read_conformed_csv(
            spark, join_path(path), "results file", [*roles, *GAME_DETAIL_ROLES]
        )
    )


def _with_entry_order_from_id(df: DataFrame) -> DataFrame:
    return (
        df.withColumn(ENTRY_ORDER, coalesce("game_id", ENTRY_ORDER))
        if "game_id" in df.columns
        else df
    )


def _read_conformed_csv(
    spark: SparkSession, path: str, file_kind: str, roles: Sequence[Role]
) -> DataFrame:
    """Read a CSV file and conform it to ``roles``. ``entry_order`` increases by row, ending at the maximum id."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{file_kind} {path} does not exist")
    headers = read_headers(spark, path)
    resolve_roles(headers, roles, f"{file_kind} {path}")
    records, record_count = read_records(spark, path)
    header_cells = transform(
        split_raw_cells(col("record")),
        lambda cell: lower(coalesce(cell_text(cell), lit(""))),
    )
    is_same_header = header_cells == transform(
        lit(headers), lambda header: lower(header)
    )
    mismatch_error = raise_error(
        concat(
            lit(f"{file_kind} {path}: a file has another header than {headers}: "),
            "record",
        )
    )
    data_records = records.filter(
        when(~col("is_header"), True)
        .when(is_same_header, False)
        .otherwise(mismatch_error)
    )
    split_df = data_records.select(
        "number", split_raw_cells(col("record")).alias("cells")
    )
    cell_exprs = [cell_text(get("cells", position)) for position in range(len(headers))]
    parsed_df = split_df.select(
        *cell_exprs, col("number") + (_MAX_ID - record_count + 1)
    ).toDF(*headers, ENTRY_ORDER)
    return conform(
        parsed_df, [*roles, Role(ENTRY_ORDER, (ENTRY_ORDER,), "as_given")], file_kind
    )
