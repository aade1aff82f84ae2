"""Team join keys and helpers that unpivot games into one row per side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when, xxhash64

from matchrank.functions.text import blank_as_null
from matchrank.scaling.joins import JoinStrategy, lookup
from matchrank.sources.roles import KEYED_BY_ID

# Optional columns that hold a precomputed team key for each side.
_PRECOMPUTED_KEY_COLUMNS = {"home": "_home_number", "away": "_away_number"}


def has_team_ids(games: DataFrame) -> bool:
    """Return whether both team id columns are present. If not, teams are keyed by name."""
    return {"home_id", "away_id"} <= set(games.columns)


def without_team_ids(games: DataFrame) -> DataFrame:
    """Drop the team id columns so that teams are keyed by name."""
    return games.drop("home_id", "away_id")


def is_keyed_by_id(games: DataFrame) -> Column:
    """Return the row-level equivalent of :func:`has_team_ids`, since a multi-league table can mix key types."""
    return (
        col(KEYED_BY_ID) if KEYED_BY_ID in games.columns else lit(has_team_ids(games))
    )


def team_key(games: DataFrame, side: str) -> Column:
    """Return the join key of the ``home`` or ``away`` team: its id or exact name, or null if missing."""
    if _PRECOMPUTED_KEY_COLUMNS[side] in games.columns:
        return col(_PRECOMPUTED_KEY_COLUMNS[side])
    team_id = col(f"{side}_id")
    name = col(f"{side}_team")
    if KEYED_BY_ID not in games.columns:
        return team_id if has_team_ids(games) else blank_as_null(name)
    team_id = when(col(KEYED_BY_ID), team_id)
    name = when(~col(KEYED_BY_ID), blank_as_null(name))
    return when(
        team_id.isNotNull() | name.isNotNull(),
        struct(team_id.alias("id"), name.alias("name")),
    )


def with_hashed_name_keys(
    games: DataFrame, teams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rekey name-keyed ``games`` and the materialized table of all their ``teams`` by a hash of the name.

    Numeric keys are much cheaper to group, sort and shuffle. On a hash collision, the inputs are returned unchanged.
    """

    def hash_name(name: Column) -> Column:
        return when(name.isNotNull(), xxhash64(name))

    hashed_teams = teams.withColumn("team_id", hash_name(col("team_id")))
    if not hashed_teams.groupBy("team_id").count().filter("count > 1").isEmpty():
        return games, teams
    return (
        games.withColumns(
            {
                key_col: hash_name(team_key(games, side))
                for side, key_col in _PRECOMPUTED_KEY_COLUMNS.items()
            }
        ),
        hashed_teams,
    )


def explode_sides(
    rows: DataFrame, *keep: Column | str, **columns: tuple[str, str]
) -> DataFrame:
    """Explode each row into two, flagged by ``is_away``. ``columns`` maps output names to (home, away) SQL expressions.

    This scans the input once, whereas a union would scan it twice, and unused columns are pruned.
    """
    side_cols = [
        expr(f"if(is_away, {away}, {home}) AS {name}")
        for name, (home, away) in columns.items()
    ]
    return rows.selectExpr("*", "explode(array(false, true)) AS is_away").select(
        *keep, "is_away", *side_cols
    )


def game_sides(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per game side with ``team_id``, ``team``, ``opponent_id``, ``points_for`` and ``points_against``.

    Both id columns hold team keys, so they contain names if the games have no team ids.
    """
    name_cols = ["home_team", "away_team"] if "home_team" in games.columns else []
    keyed_games = games.select(
        *keep,
        *name_cols,
        "home_score",
        "away_score",
        is_keyed_by_id(games).alias(KEYED_BY_ID),
        team_key(games, "home").alias("home_key"),
        team_key(games, "away").alias("away_key"),
    )
    return explode_sides(
        keyed_games,
        *keep,
        KEYED_BY_ID,
        team_id=("home_key", "away_key"),
        **({"team": tuple(name_cols)} if name_cols else {}),
        opponent_id=("away_key", "home_key"),
        points_for=("home_score", "away_score"),
        points_against=("away_score", "home_score"),
        margin=("home_score - away_score", "away_score - home_score"),
    )


def join_teams_to_games(
    games: DataFrame,
    teams: DataFrame,
    group_cols: Sequence[str] = (),
    strategy: JoinStrategy | None = None,
) -> DataFrame:
    """Join ``teams`` to ``games`` on the team key, adding each team column ``c`` as ``home_c`` and ``away_c``."""
    join_keys = {
        f"{side}_": [*group_cols, team_key(games, side)] for side in ("home", "away")
    }
    return lookup(games, teams, [*group_cols, "team_id"], join_keys, strategy=strategy)


def join_teams_to_matchups(
    matchups: DataFrame, teams: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Join ``teams`` to ``matchups`` on team id, adding each team column ``c`` as ``team1_c`` and ``team2_c``."""
    return lookup(
        matchups,
        teams,
        ["team_id"],
        {"team1_": ["team1_id"], "team2_": ["team2_id"]},
        base=base,
    )
