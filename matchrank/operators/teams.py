"""Each team's name, record, scoring averages and venue splits.

All rows count, repeats included. A draw, or a game that lacks a score, is a loss for both sides.
Sides without an id form one team with a null id, whose numbers are all 0. When names are the keys,
a blank name is no team. Either way the game still counts for the opponent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from matchrank.operators.sides import game_sides
from matchrank.sources.roles import ENTRY_ORDER, KEYED_BY_ID

RECORD_COLUMNS = ("games_played", "wins", "losses", "win_pct")
SCORING_COLUMNS = ("avg_points_for", "avg_points_against", "avg_margin")
VENUE_COLUMNS = ("home_games", "away_games", "home_avg_margin", "away_avg_margin")
TEAM_COLUMNS = ("team_id", "team", *RECORD_COLUMNS, *SCORING_COLUMNS, *VENUE_COLUMNS)

# What one side of one game adds to its team's totals. A missing score adds nothing, the other still counts.
TOTALS = {
    "games_played": "1",
    "wins": "if(points_for > points_against, 1, 0)",
    "points_for": "coalesce(points_for, 0D)",
    "points_against": "coalesce(points_against, 0D)",
}

_IS_TEAM = f"team_id IS NOT NULL OR {KEYED_BY_ID}"


def team_aggregates(games: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per team with :data:`TEAM_COLUMNS`."""
    return summarise_team_sums(aggregate_team_sums(games, scope), scope)


def sum_totals(times: str = "1") -> list[Column]:
    """Aggregates of :data:`TOTALS` over game sides, each side counting ``times`` times."""
    return [expr(f"sum({times} * {term}) AS {name}") for name, term in TOTALS.items()]


def team_totals(games: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """:data:`TOTALS` per team key: all that ratings need, and additive over batches of games."""
    return (
        game_sides(games, scope)
        .filter(_IS_TEAM)
        .groupBy(*scope, "team_id")
        .agg(*sum_totals())
    )


def with_averages(totals: DataFrame) -> DataFrame:
    """Add the record and scoring columns to :func:`team_totals`."""
    counted = totals.withColumns({name: _zero_if_null_id(name) for name in TOTALS})
    return counted.selectExpr(
        "*",
        "games_played - wins AS losses",
        "wins / greatest(games_played, 1) AS win_pct",
        "points_for / greatest(games_played, 1) AS avg_points_for",
        "points_against / greatest(games_played, 1) AS avg_points_against",
        "(points_for - points_against) / greatest(games_played, 1) AS avg_margin",
    )


def aggregate_name_variants(games: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Totals per team key, name as written and venue, and the ``first_entry`` that had them.

    With the name as a key rather than a value, the pass over all games is a hash aggregation.
    """
    order = next(
        (name for name in (ENTRY_ORDER, "row_no", "game_id") if name in games.columns),
        None,
    )
    ordered = games.withColumn(ENTRY_ORDER, col(order) if order else lit(0))
    return (
        game_sides(ordered, [*scope, ENTRY_ORDER])
        .groupBy(*scope, KEYED_BY_ID, "team_id", "team", "is_away")
        .agg(
            *sum_totals(),
            expr("count(margin) AS scored_games"),
            expr("sum(margin) AS margin"),
            expr(f"min({ENTRY_ORDER}) AS first_entry"),
        )
    )


def display_name() -> Column:
    """An aggregate over :func:`tally_spellings`: the name in the first home game, else in the first game."""
    return expr("min(struct(is_away, first_entry, team IS NULL, team)).team")


def aggregate_team_sums(games: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Raw sums per team key. Every game is in ``home_games`` of exactly one row."""
    sums = [f"sum({name}) AS {name}" for name in TOTALS] + _venue_sums(
        "games_played", "scored_games"
    )
    spellings = aggregate_name_variants(games, scope)
    return spellings.groupBy(*scope, KEYED_BY_ID, "team_id").agg(
        display_name().alias("team"), *map(expr, sums)
    )


def summarise_team_sums(tally: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Turn :func:`tally_teams` into :data:`TEAM_COLUMNS`, row by row."""
    return (
        with_averages(tally.filter(_IS_TEAM))
        .withColumns(_venue_columns())
        .select(*scope, *TEAM_COLUMNS)
    )


def venue_splits(games: DataFrame) -> DataFrame:
    """:data:`VENUE_COLUMNS` per team key, in one shuffle that carries no names."""
    sums = map(expr, _venue_sums("1", "int(margin IS NOT NULL)"))
    tally = game_sides(games).filter(_IS_TEAM).groupBy("team_id").agg(*sums)
    return tally.withColumns(_venue_columns()).select("team_id", *VENUE_COLUMNS)


def _venue_sums(games: str, scored_games: str) -> list[str]:
    """Aggregates for both venues, over rows that each stand for so many ``games``."""
    terms = {"games": games, "scored_games": scored_games, "margin": "margin"}
    venues = {"home": "NOT is_away", "away": "is_away"}
    return [
        f"sum(if({venues[venue]}, {terms[name]}, 0)) AS {venue}_{name}"
        for venue in venues
        for name in terms
    ]


def _venue_columns() -> dict[str, Column]:
    """A venue's mean margin is 0 without games there, and null if one of them lacks a score."""
    columns = {}
    for venue in ("home", "away"):
        mean = f"if({venue}_scored_games = {venue}_games, {venue}_margin / greatest({venue}_games, 1), NULL)"
        columns[f"{venue}_avg_margin"] = _zero_if_null_id(mean)
        columns[f"{venue}_games"] = _zero_if_null_id(f"{venue}_games")
    return columns


def _zero_if_null_id(value: str) -> Column:
    return expr(f"if(team_id IS NULL, 0, {value})")
