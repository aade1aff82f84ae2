"""Monte Carlo estimates of each team's probability of finishing first in its conference.

A team's results across all simulations are stored as one vector. Large conferences are partitioned into buckets
(the ``lane`` column): first by matchup, which also spreads out skewed teams, and then by team. Only the bucket
leaders are shuffled to a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from matchrank.operators.sides import explode_sides
from matchrank.operators.standings import fixture_totals
from matchrank.scaling.joins import lookup, materialize_if_large
from matchrank.scaling.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIXTURES_PER_LANE = 2_000
_MAX_BUCKETS = 4_096
_SIDES_PER_BATCH = 64


def title_odds(
    matchups: DataFrame, stats: DataFrame, num_simulations: int = 2_000, seed: int = 0
) -> DataFrame:
    """Return ``conference``, ``fixtures``, ``expected_wins`` and ``title_prob`` for each team id in ``matchups``.

    ``matchups`` must include ``team1_win_prob``. Each simulation's champion has the highest win rate over the
    games in ``stats`` and the matchups, with ties broken by lowest id. The standard error of ``title_prob`` is at most
    ``0.5 / sqrt(num_simulations)``. Random draws depend only on ``seed`` and the match id, so runs are reproducible.
    """
    sides = explode_sides(
        matchups.withColumn("draw", xxhash64(lit(seed), "match_id")),
        "draw",
        "team1_win_prob",
        team_id=("team1_id", "team2_id"),
        conference=("team1_conf", "team2_conf"),
    )
    sides = materialize(sides.filter("team_id IS NOT NULL"))
    totals = materialize(
        fixture_totals(
            sides, expected_wins="if(is_away, 1 - team1_win_prob, team1_win_prob)"
        )
    )
    num_buckets = expr(
        f"least(ceil(sum(fixtures) / {FIXTURES_PER_LANE}), {_MAX_BUCKETS}) AS lanes"
    )
    teams = materialize(
        lookup(
            totals,
            materialize_if_large(totals.groupBy("conference").agg(num_buckets)),
            ["conference"],
        )
        .join(stats.select("team_id", "wins", "games_played"), "team_id", "left")
        .fillna({"wins": 0, "games_played": 0})
        .selectExpr(
            "team_id", "conference", "lanes", "wins", "games_played + fixtures AS games"
        )
    )
    title_probs = (
        lookup(sides.drop("conference"), teams, ["team_id"])
        .withColumn("lane", pmod("draw", "lanes"))
        .groupBy("conference", "lane")
        .applyInArrow(
            lambda lane: _simulate_bucket(lane, num_simulations),
            "team_id BIGINT, conference STRING, lanes BIGINT, wins BIGINT, games BIGINT, won BINARY",
        )
        .withColumn("lane", pmod(xxhash64("team_id"), "lanes"))
        .groupBy("conference", "lane")
        .applyInArrow(
            _bucket_leaders, "conference STRING, shares BINARY, leaders BINARY"
        )
        .groupBy("conference")
        .applyInArrow(_count_titles, "team_id BIGINT, title_prob DOUBLE")
    )
    return totals.join(title_probs, "team_id", "left").fillna({"title_prob": 0.0})


def _simulate_bucket(lane: pa.Table, num_simulations: int) -> pa.Table:
    """Simulate one bucket's matchups and return each team's win count per simulation in ``won``."""
    _, first_rows, team_indices = np.unique(
        lane["team_id"], return_index=True, return_inverse=True
    )
    seeds, win_probs, is_away = (
        lane[name].to_numpy()[:, None] for name in ("draw", "team1_win_prob", "is_away")
    )
    win_counts = np.zeros((len(first_rows), num_simulations), np.uint32)
    for start in range(0, len(lane), _SIDES_PER_BATCH):
        batch = slice(start, start + _SIDES_PER_BATCH)
        results = (
            _uniforms(seeds[batch], num_simulations) < win_probs[batch]
        ) != is_away[batch]
        for team_index, is_win in zip(team_indices[batch], results, strict=True):
            win_counts[team_index] += is_win
    teams = lane.select(["team_id", "conference", "lanes", "wins", "games"]).take(
        first_rows
    )
    return teams.append_column(
        "won", pa.array([counts.tobytes() for counts in win_counts])
    )


def _uniforms(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate the first ``count`` SplitMix64 values for each seed, scaled to [0, 1)."""
    values = seeds.view(np.uint64) + np.arange(
        1, count + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (values >> np.uint64(11)).view(np.int64) * 2.0**-53


def _bucket_leaders(lane: pa.Table) -> pa.Table:
    """Return the bucket's highest win rate and the corresponding team id for each simulation."""

    def iter_win_rates() -> Iterator[tuple[np.ndarray, int]]:
        sorted_bucket = lane.sort_by("team_id")
        team_ids, starts, sizes = np.unique(
            sorted_bucket["team_id"], return_index=True, return_counts=True
        )
        for team_id, start, size in zip(team_ids, starts, sizes, strict=True):
            current_wins = np.int64(sorted_bucket["wins"][start].as_py())
            total_wins = sum(
                _decode_vectors(sorted_bucket["won"].slice(start, size), np.uint32),
                current_wins,
            )
            yield total_wins / sorted_bucket["games"][start].as_py(), team_id

    win_rates, leaders = _find_leaders(iter_win_rates())
    vectors = {"shares": [win_rates.tobytes()], "leaders": [leaders.tobytes()]}
    return pa.table({"conference": lane["conference"][:1], **vectors})


def _count_titles(lanes: pa.Table) -> pa.Table:
    _, champions = _find_leaders(
        zip(
            _decode_vectors(lanes["shares"], np.float64),
            _decode_vectors(lanes["leaders"], np.int64),
            strict=True,
        )
    )
    team_ids, title_counts = np.unique(champions, return_counts=True)
    return pa.table({"team_id": team_ids, "title_prob": title_counts / len(champions)})


def _find_leaders(candidates: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    best_rates, leaders = -1.0, np.int64(0)
    for win_rates, team_ids in candidates:
        is_better = (win_rates > best_rates) | (
            (win_rates == best_rates) & (team_ids < leaders)
        )
        best_rates = np.where(is_better, win_rates, best_rates)
        leaders = np.where(is_better, team_ids, leaders)
    return best_rates, leaders


def _decode_vectors(column: pa.ChunkedArray, dtype: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), dtype) for value in column)
