"""Point-in-time pregame features for each side of a clean game: rating, rest and form.

Windows run over one row per team and day, or over fixed-size chunks, so partition sizes stay
bounded regardless of how many games a team plays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    lag,
    try_divide,
    unix_date,
    when,
)

from matchrank.functions.numbers import null_as_zero
from matchrank.operators.sides import game_sides
from matchrank.options import ALPHA
from matchrank.scaling.joins import lookup
from matchrank.scaling.ordering import number_rows
from matchrank.scaling.scratch import materialize

TEAM_DAY_KEYS = ("team_id", "played_on")
FORM_GAMES = 5

_GAMES_PER_CHUNK = 20_000


def prior_days_window(
    keys: Sequence[str] = ("team_id",), count: int | None = None
) -> WindowSpec:
    """Return a window over all prior game days, or the last ``count``. Assumes one row per key and day."""
    start = Window.unboundedPreceding if count is None else -count
    return Window.partitionBy(*keys).orderBy("played_on").rowsBetween(start, -1)


def join_team_days(
    games: DataFrame, team_days: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Join the materialized ``team_days`` to each side by team and game date, as ``home_*`` and ``away_*``."""
    side_keys = {f"{side}_": [f"{side}_id", "played_on"] for side in ("home", "away")}
    return lookup(games, team_days, TEAM_DAY_KEYS, side_keys, base=base)


def pregame_ratings(games: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add both sides' shrunk ratings, computed from strictly earlier days, to each materialized clean game."""
    prior, net = (
        null_as_zero(F.sum(name).over(prior_days_window())) for name in ("games", "net")
    )
    team_days = (
        game_sides(games, ["played_on"])
        .groupBy(*TEAM_DAY_KEYS)
        .agg(F.count("*").alias("games"), F.sum("margin").alias("net"))
        .select(*TEAM_DAY_KEYS, prior.alias("prior"), net.alias("net"))
        .select(
            *TEAM_DAY_KEYS,
            "prior",
            null_as_zero(try_divide("net", col("prior") + alpha)).alias("rating"),
        )
    )
    return join_team_days(games, materialize(team_days)).selectExpr(
        "*",
        "home_rating - away_rating AS rating_diff",
        "home_score - away_score AS margin",
    )


def rest_days(games: DataFrame) -> DataFrame:
    """Compute rest days and prior-week and same-day game counts for each side of each materialized clean game."""
    day_window = Window.partitionBy("team_id").orderBy(unix_date("played_on"))
    sides = game_sides(games, ["game_id", "played_on"]).select(
        "game_id", *TEAM_DAY_KEYS
    )
    team_days = (
        sides.groupBy(*TEAM_DAY_KEYS)
        .agg(F.count("*").alias("games"))
        .select(
            *TEAM_DAY_KEYS,
            datediff("played_on", lag("played_on").over(day_window)).alias("rest_days"),
            null_as_zero(F.sum("games").over(day_window.rangeBetween(-7, -1))).alias(
                "games_last_week"
            ),
            (col("games") - 1).alias("other_games_today"),
        )
    )
    return lookup(sides, materialize(team_days), TEAM_DAY_KEYS)


def recent_form(
    games: DataFrame, lookback: int = FORM_GAMES, chunk_size: int = _GAMES_PER_CHUNK
) -> DataFrame:
    """Compute each side's win streak and form over the ``lookback`` games before each materialized clean game.

    Form needs game-level rows, and a team may play any number of games in a day, so all sides are
    globally sorted and split into chunks. The last rows of each chunk are replicated into the next.
    Streaks that extend beyond this overlap are resolved from a summary with one row per team and chunk.
    """
    if chunk_size < lookback:
        raise ValueError(
            f"a chunk of {chunk_size} games cannot hold the last {lookback}"
        )
    sides = game_sides(games, ["game_id", "played_on"]).select(
        "game_id", *TEAM_DAY_KEYS, "margin"
    )
    ordered_sides = number_rows(sides, "place", [*TEAM_DAY_KEYS, "game_id"]).selectExpr(
        "game_id",
        "team_id",
        "margin",
        "place",
        f"place div {chunk_size} AS own_chunk",
        "if(margin > 0, NULL, place) AS setback",
    )
    chunks = ordered_sides.withColumn(
        "chunk",
        expr(f"explode(sequence(own_chunk, (place + {lookback}) div {chunk_size}))"),
    )
    window = Window.partitionBy("team_id", "chunk").orderBy("place")
    form_window = window.rowsBetween(-lookback, -1)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    streak_start = coalesce(
        "last_setback", "carried_setback", col("first_place") - 1, col("place") - 1
    )
    return (
        chunks.select(
            "*",
            F.count("*").over(form_window).alias("form_games"),
            F.count(when(col("margin") > 0, 1)).over(form_window).alias("form_wins"),
            avg("margin").over(form_window).alias("form_margin"),
            F.max("setback").over(prior_window).alias("last_setback"),
            F.min("place").over(prior_window).alias("first_place"),
        )
        .filter("chunk = own_chunk")
        .join(_streak_resets_by_chunk(ordered_sides), ["team_id", "chunk"], "left")
        .withColumn("win_streak", col("place") - 1 - streak_start)
        .select(
            "game_id", "team_id", "form_games", "form_wins", "form_margin", "win_streak"
        )
    )


def _streak_resets_by_chunk(ordered_sides: DataFrame) -> DataFrame:
    """Return the row number of the last streak reset before each chunk, for the one team that continues into it."""
    prior_chunks = (
        Window.partitionBy("team_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_reset = coalesce(
        F.max("setback").over(prior_chunks), F.min("place").over(prior_chunks) - 1
    )
    return (
        ordered_sides.groupBy("team_id", col("own_chunk").alias("chunk"))
        .agg(F.max("setback").alias("setback"), F.min("place").alias("place"))
        .select("team_id", "chunk", last_reset.alias("carried_setback"))
        .filter("carried_setback IS NOT NULL")
    )
