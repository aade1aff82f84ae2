"""Validate and parse the data folders of many small leagues, uploaded as ``(league_id, file_name, file_text)`` rows.

Every file has its own header, so roles are resolved per row and all leagues load in one job.
File names are unique within a league, so each per-league group of files here has at most four rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from matchrank.functions.csv_text import (
    cell_text,
    first_record,
    split_raw_cells,
    records,
)
from matchrank.sources.conform import parse_cell
from matchrank.sources.roles import (
    GAME_ROLES,
    KEYED_BY_ID,
    MATCHUP_FILES,
    MATCHUP_ROLES,
    NO_MATCHUP_FILE_MESSAGE,
    RESULTS_FILE,
    Role,
    normalise_headers,
    role_position,
)

_RECORDS_PER_BLOCK = 1_000


def resolve_header_roles(files: DataFrame) -> DataFrame:
    """Return one row per results or matchup file and role, with the matching header and its position."""

    def build_position_map(roles: Sequence[Role]) -> Column:
        return create_map(
            *[
                expr
                for role in roles
                for expr in (lit(role.name), _header_position(role))
            ]
        )

    role_positions = when(_is_results_file(), build_position_map(GAME_ROLES)).otherwise(
        build_position_map(MATCHUP_ROLES)
    )
    return (
        _with_headers(files.filter(_is_results_file() | _is_matchup_file()))
        .select(
            "league_id",
            "file_name",
            "headers",
            explode(role_positions).alias("role_name", "column_no"),
        )
        .withColumn("header_cell", try_element_at("headers", col("column_no")))
        .select("league_id", "file_name", "role_name", "header_cell", "column_no")
    )


def validate_league_folders(files: DataFrame) -> DataFrame:
    """Check that each league has the files and columns required for a forecast, returning one row per league.

    ``status``, ``missing_role`` and ``reason`` describe the first problem. ``results_problem`` and
    ``matchups_problem`` hold the same three fields for each file, or null if that file is valid.
    """
    results_check = struct(
        when(_has_team_ids(), "id").otherwise("name").alias("key_mode"),
        _missing_column_problem("results_column_missing", GAME_ROLES).alias("problem"),
    )
    matchups_check = struct(
        _matchup_file_rank().alias("rank"),
        "file_name",
        _missing_column_problem("matchup_column_missing", MATCHUP_ROLES).alias(
            "problem"
        ),
    )
    no_results = _problem_struct(
        "no_results_file", None, lit(f"no results file {RESULTS_FILE}")
    )
    no_matchups = _problem_struct("no_matchup_file", None, lit(NO_MATCHUP_FILE_MESSAGE))
    first_problem = coalesce("results_problem", "matchups_problem")
    return (
        _with_headers(files)
        .select(
            "league_id",
            when(_is_results_file(), results_check).alias("results"),
            when(_is_matchup_file(), matchups_check).alias("matchups"),
        )
        .groupBy("league_id")
        .agg(F.min("results").alias("results"), F.min("matchups").alias("matchups"))
        .select(
            "league_id",
            col("matchups.file_name").alias("matchup_file"),
            "results.key_mode",
            when(isnull("results"), no_results)
            .otherwise(col("results.problem"))
            .alias("results_problem"),
            when(isnull("matchups"), no_matchups)
            .otherwise(col("matchups.problem"))
            .alias("matchups_problem"),
        )
        .withColumn("status", coalesce(first_problem.status, lit("ok")))
        .withColumns(
            {"missing_role": first_problem.missing_role, "reason": first_problem.reason}
        )
    )


def parse_league_games(files: DataFrame) -> DataFrame:
    """Parse every results file that has the required columns into typed records, numbered by ``row_no``."""
    results_files = _with_headers(files.filter(_is_results_file())).withColumn(
        KEYED_BY_ID, _has_team_ids()
    )
    return _parse_records(results_files, GAME_ROLES, keep=KEYED_BY_ID)


def parse_league_matchups(files: DataFrame) -> DataFrame:
    """Parse each league's highest-priority matchup file into typed records, if it has the required columns."""
    file_rank = row_number().over(
        Window.partitionBy("league_id").orderBy(_matchup_file_rank())
    )
    selected_files = (
        files.filter(_is_matchup_file())
        .withColumn("choice", file_rank)
        .filter("choice = 1")
    )
    return _parse_records(
        _with_headers(selected_files), MATCHUP_ROLES, keep="file_name"
    )


def _is_results_file() -> Column:
    return col("file_name") == RESULTS_FILE


def _is_matchup_file() -> Column:
    return col("file_name").isin(*MATCHUP_FILES)


def _matchup_file_rank() -> Column:
    return array_position(lit(list(MATCHUP_FILES)), col("file_name"))


def _with_headers(files: DataFrame) -> DataFrame:
    """Add the original header cells as ``headers``, and the form used for alias matching as ``normalised``."""
    headers = coalesce(
        transform(split_raw_cells(col("header_record")), cell_text), array()
    )
    return (
        files.withColumn("header_record", first_record(col("file_text")))
        .withColumn("headers", headers)
        .withColumn("normalised", normalise_headers(col("headers")))
    )


def _header_position(role: Role) -> Column:
    return role_position(col("normalised"), role)


def _has_team_ids() -> Column:
    has_home_id, has_away_id = (
        _header_position(role).isNotNull() for role in GAME_ROLES if role.kind == "id"
    )
    return has_home_id & has_away_id


def _parse_records(files: DataFrame, roles: Sequence[Role], keep: str) -> DataFrame:
    role_names = [role.name for role in roles]
    # As a filter, this predicate would be pushed below the projections and parse each header once per alias.
    has_required_cols = F.expr(
        " AND ".join(f"{role.name} IS NOT NULL" for role in roles if role.required)
    )
    numbered_records = posexplode(
        when(has_required_cols, records(col("file_text")))
    ).alias("row_no", "record")
    metadata_cols = ["league_id", keep, "row_no"]
    return (
        files.withColumns({role.name: _header_position(role) for role in roles})
        .select("league_id", keep, *role_names, numbered_records)
        .filter("row_no > 0")
        # Spread large files across tasks while keeping each small file in a single partition.
        .repartition("league_id", floor(col("row_no") / _RECORDS_PER_BLOCK))
        .withColumns(
            {
                "cells": split_raw_cells(col("record")),
                "row_no": col("row_no").cast("bigint"),
            }
        )
        .selectExpr(
            *metadata_cols,
            *[f"try_element_at(cells, {name}) AS {name}" for name in role_names],
        )
        # The generator blocks predicate pushdown, so cells are not split again for every downstream filter.
        .select(
            *metadata_cols,
            inline(
                array(
                    struct(*[cell_text(col(name)).alias(name) for name in role_names])
                )
            ),
        )
        .select(
            *metadata_cols,
            *[parse_cell(col(role.name), role).alias(role.name) for role in roles],
        )
    )


def _problem_struct(status: str, role_name: str | None, reason: Column) -> Column:
    missing_role = lit(role_name).cast("string")
    return struct(
        lit(status).alias("status"),
        missing_role.alias("missing_role"),
        reason.alias("reason"),
    )


def _missing_column_problem(status: str, roles: Sequence[Role]) -> Column:
    """Return a problem struct for the first required role missing from the header, or null if all are present."""

    def check_required_role(role: Role) -> Column:
        reason = concat(
            lit(f"{role.missing_message}; headers found: "), to_json("headers")
        )
        return when(
            _header_position(role).isNull(), _problem_struct(status, role.name, reason)
        )

    return coalesce(*[check_required_role(role) for role in roles if role.required])
