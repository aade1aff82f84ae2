"""Elo ratings: monthly over one large history, or game by game within small leagues."""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchrank.functions.numbers import sql_double
from matchrank.functions.text import blank_as_null
from matchrank.operators.months import months_of_play, replay_months

# The starting rating, the rating difference for 10:1 odds, and the maximum rating change per game.
INITIAL_RATING = 1500.0
SCALE = 400.0
K_FACTOR = 20.0
# Cap on a team's total K-factor per month, so teams with many games do not overshoot on stale ratings.
MONTHLY_STAKE = 700.0

_HOME_RESULT = "(signum(home_score - away_score) + 1) / 2"
_ROWS_PER_BATCH = 10_000


def monthly_elo(games: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Return ``games_played``, ``elo`` and ``peak_elo`` per team, from materialized clean games.

    All games in a month use the ratings from the start of that month, so they can be processed in parallel.
    """
    residual = f"results - meetings / (1 + pow(10, (away_elo - home_elo) / {sql_double(SCALE)}))"
    elo_delta = f"coalesce(least({sql_double(k_factor)}, {sql_double(MONTHLY_STAKE)} / games) * surprise, 0)"
    states = replay_months(
        games,
        months_of_play(games),
        start=[
            "0L AS games_played",
            f"{sql_double(INITIAL_RATING)} AS elo",
            f"{sql_double(INITIAL_RATING)} AS peak_elo",
        ],
        per_pairing={"meetings": "count(*)", "results": f"sum({_HOME_RESULT})"},
        evidence={
            "games": ("meetings", "meetings"),
            "surprise": (residual, f"-({residual})"),
        },
        update=[
            "games_played + coalesce(games, 0) AS games_played",
            f"elo + {elo_delta} AS elo",
            f"greatest(peak_elo, elo + {elo_delta}) AS peak_elo",
        ],
    )
    return deque(states, maxlen=1).pop()


def league_elo(games: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Return ``games_played`` and ``elo`` per league and team name, processing games in ``row_no`` order.

    Each update depends on the previous one, so leagues are the unit of parallelism. A league's games
    come from a single uploaded file. They are streamed in sorted batches, and only the current
    league's ratings are held in memory.
    """

    def compute_final_ratings(results: Iterable[tuple]) -> Iterator[dict]:
        for league_id, league_results in groupby(results, key=itemgetter(0)):
            elo = defaultdict(lambda: INITIAL_RATING)
            games_played = Counter()
            for _, home, away, result in league_results:
                home_delta = k_factor * (
                    result - 1 / (1 + 10 ** ((elo[away] - elo[home]) / SCALE))
                )
                for team, delta in ((home, home_delta), (away, -home_delta)):
                    elo[team] += delta
                    games_played[team] += 1
            for team, rating in elo.items():
                yield {
                    "league_id": league_id,
                    "team": team,
                    "games_played": games_played[team],
                    "elo": rating,
                }

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings = compute_final_ratings(
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        while rows := list(islice(ratings, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    return (
        games.filter(blank_as_null(col("home_team")) != blank_as_null(col("away_team")))
        .selectExpr(
            "league_id", "row_no", "home_team", "away_team", f"{_HOME_RESULT} AS result"
        )
        .filter("result IS NOT NULL")
        .repartition("league_id")
        .sortWithinPartitions("league_id", "row_no")
        .drop("row_no")
        .mapInArrow(
            rate_partition,
            "league_id BIGINT, team STRING, games_played BIGINT, elo DOUBLE",
        )
    )
