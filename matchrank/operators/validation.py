"""Validate game results and split them into clean and rejected games.

The published ratings use every input row without validation. All date-dependent logic and all other
rating systems use clean games: deduplicated, with two distinct team IDs, valid scores and a valid date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from matchrank.functions.parsing import parse_date, parse_score
from matchrank.functions.text import empty_as_null
from matchrank.scaling.joins import lookup, split_by_keys, materialize_if_large
from matchrank.sources.tables import GAME_COLUMN_TYPES, GAME_COLUMNS

# Rejection reasons and their SQL predicates, in evaluation order.
REJECTION_RULES = {
    "conflict": "is_conflict",
    "missing_id": "home_id IS NULL OR away_id IS NULL",
    "same_team": "home_id = away_id",
    "bad_score": "home_score IS NULL OR away_score IS NULL",
    "bad_date": "played_on IS NULL",
}
CLEAN = "clean"

RESULT_COLUMNS = (
    "game_id",
    "played_on",
    "home_id",
    "home_score",
    "away_id",
    "away_score",
)
CLEAN_COLUMNS = (*RESULT_COLUMNS, "home_team", "home_conf", "away_team", "away_conf")


def with_empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in the raw game columns of a games or reports DataFrame."""
    string_columns = [
        name for name, sql_type in GAME_COLUMN_TYPES.items() if sql_type == "STRING"
    ]
    return df.withColumns({name: empty_as_null(col(name)) for name in string_columns})


def deduplicate_games(results: DataFrame) -> DataFrame:
    """Return one row per ``game_id`` with its raw columns, row count (``copies``) and ``is_conflict`` flag.

    IDs are counted first so that full rows are shuffled only for candidate duplicates. Duplicates are
    identical if and only if their min and max structs are equal. Both support partial aggregation before
    the shuffle, so heavily duplicated games do not cause skew.
    """
    games = with_empty_as_null(results).select("game_id", *GAME_COLUMNS)
    candidates, unique = split_by_keys(
        games, games.groupBy("game_id").count().filter("count > 1"), "game_id"
    )
    return (
        candidates.select("game_id", struct(*GAME_COLUMNS).alias("cells"))
        .groupBy("game_id")
        .agg(
            count("*").alias("copies"),
            F.min("cells").alias("cells"),
            F.max("cells").alias("largest"),
        )
        .selectExpr("game_id", "copies", "cells != largest AS is_conflict", "cells.*")
        .union(unique.selectExpr("game_id", "1L", "false", *GAME_COLUMNS))
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Add ``home_score`` and ``away_score``, parsed from the raw points columns of games or reports."""
    return df.withColumns(
        {f"{side}_score": parse_score(col(f"{side}_pts")) for side in ("home", "away")}
    )


def validate_games(results: DataFrame) -> DataFrame:
    """Return one typed row per ``game_id`` with its row count (``copies``) and validation ``status``."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in REJECTION_RULES.items()
    )
    return (
        with_scores(deduplicate_games(results))
        .withColumn(
            "played_on", when(~col("is_conflict"), parse_date(col("game_date")))
        )
        .selectExpr(
            *CLEAN_COLUMNS,
            "copies",
            f"CASE {when_clauses} ELSE '{CLEAN}' END AS status",
        )
    )


def clean_games(
    results: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the given ``columns`` of the games that pass :func:`validate_games`."""
    # Filter with a generator that emits zero or one row, because predicate pushdown on a regular filter
    # would duplicate the parsing expressions. The generator also blocks pushdown of filters added by callers.
    generator_expr = (
        f"inline(if(status = '{CLEAN}', array(struct({', '.join(columns)})), NULL))"
    )
    return validate_games(results).selectExpr(generator_expr)


def rejected_rows(results: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the raw rows and ``status`` of every game rejected in the materialized ``validated`` DataFrame."""
    rejected = validated.filter(col("status") != CLEAN).select("game_id", "status")
    return lookup(results, materialize_if_large(rejected), ["game_id"], how="inner")
