"""Conform game and matchup tables to canonical column names and types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, IntegralType, StringType

from matchrank.functions.parsing import parse_id, parse_score
from matchrank.functions.text import empty_as_null
from matchrank.sources.roles import (
    GAME_DETAIL_ROLES,
    GAME_ROLES,
    MATCHUP_DETAIL_ROLES,
    MATCHUP_ROLES,
    Role,
    resolve_roles,
)


def conform_games(
    df: DataFrame, source: str = "games", keep_originals: bool = True
) -> DataFrame:
    """Return games with canonical ``home_team``, ``away_team``, ``home_score`` and ``away_score`` columns.

    Team ids, game id, date, conferences and remarks are also conformed if present. Invalid numbers
    become null and their rows are kept. ``source`` identifies the table in missing-column errors.
    """
    return conform(df, GAME_ROLES + GAME_DETAIL_ROLES, source, keep_originals)


def conform_matchups(
    df: DataFrame, source: str = "matchups", keep_originals: bool = True
) -> DataFrame:
    """Return matchups with ``team1`` and ``team2``, plus ``match_id``, ``team1_id`` and ``team2_id`` if present."""
    return conform(df, MATCHUP_ROLES + MATCHUP_DETAIL_ROLES, source, keep_originals)


def parse_cell(text: Column, role: Role) -> Column:
    """Parse a string column into the type required by ``role``."""
    if role.kind == "score":
        return parse_score(text)
    if role.kind == "id":
        return parse_id(text)
    return empty_as_null(text)


def conform(
    df: DataFrame, roles: Sequence[Role], source: str, keep_originals: bool = True
) -> DataFrame:
    """Replace each column of ``df`` that matches one of ``roles`` with its canonical column.

    With ``keep_originals``, the original columns are appended. Spark is case-insensitive, so an original named
    after its role is dropped, unless it is a string column that was parsed, which is kept as ``<role>_text``.
    """
    role_by_position = {
        position: role
        for role, position in resolve_roles(df.columns, roles, source).items()
    }
    used_names = {role.name for role in role_by_position.values()}
    # Headers may be duplicated or contain dots, so reference columns by position.
    positional_df = df.toDF(*[f"_{position}" for position in range(len(df.columns))])

    def preserve_column(position: int, header: str, source_type: DataType) -> Column:
        name = _unique_column_name(header, position, used_names)
        used_names.add(name.lower())
        return _cast_to_role_type(
            positional_df[position], source_type, Role(name, (), "as_given")
        ).alias(name)

    output_cols, original_cols = [], []
    for position, field in enumerate(df.schema):
        if (role := role_by_position.get(position)) is None:
            output_cols.append(preserve_column(position, field.name, field.dataType))
            continue
        output_cols.append(
            _cast_to_role_type(positional_df[position], field.dataType, role).alias(
                role.name
            )
        )
        if keep_originals and field.name.lower() != role.name:
            original_cols.append(preserve_column(position, field.name, field.dataType))
        elif (
            keep_originals
            and role.kind in ("score", "id")
            and isinstance(field.dataType, StringType)
        ):
            original_cols.append(
                preserve_column(position, f"{role.name}_text", field.dataType)
            )
    return positional_df.select(*output_cols, *original_cols)


def _unique_column_name(header: str, position: int, used_names: set[str]) -> str:
    name = header
    while not name or name.lower() in used_names:
        name = f"{name}_{position + 1}"
    return name


def _cast_to_role_type(column: Column, source_type: DataType, role: Role) -> Column:
    if isinstance(source_type, StringType):
        return parse_cell(column, role)
    if role.kind == "as_given":
        return column
    if isinstance(source_type, IntegralType) and role.kind != "text":
        return column.cast("bigint" if role.kind == "id" else "double")
    return parse_cell(column.cast("string"), role)
