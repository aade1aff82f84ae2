"""Test jobs that cannot be expressed in SQL against plain Python and NumPy reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from matchrank.operators import network, team_strengths
from matchrank.operators.bayes import MarginScale, dynamic_ratings
from matchrank.operators.margin_model import MarginModel, margin_features
from matchrank.plans import leagues, models, quality, rating_systems
from matchrank.plans.inputs import materialize_clean_games
from matchrank.plans.inputs_sql import CLEAN, PREGAME, SCORED, statement
from matchrank.plans.leagues_sql import LEAGUE_GAMES
from matchrank.plans.ratings_sql import TEAM_RATINGS
from tests.compare import assert_rows, fetch_sql_rows
from tests.conftest import configured
from tests.made_up import make_clean_games_df, make_game, make_games_df, write_tables


@pytest.fixture(scope="module")
def clean(tables):
    return fetch_sql_rows(statement(PREGAME, "FROM pregame"), tables)


@pytest.fixture(scope="module")
def all_games(tables):
    return fetch_sql_rows(statement(SCORED, "FROM scored"), tables)


@pytest.fixture(scope="module")
def team_table(tables):
    return fetch_sql_rows(TEAM_RATINGS, tables)


def design_matrix(games):
    """Return the sorted team IDs and a matrix with one row per game: 1 for the home team, -1 for the away team."""
    teams = sorted({row[side] for row in games for side in ("home_id", "away_id")})
    return teams, np.array(
        [
            [(t == row["home_id"]) - (t == row["away_id"]) for t in teams]
            for row in games
        ],
        float,
    )


def fit_ridge(features, labels, penalty):
    """Fit a ridge regression and return the coefficients followed by the unpenalised intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    return np.linalg.solve(
        design.T @ design + np.diag([penalty] * features.shape[1] + [0]),
        design.T @ labels,
    )


def fit_penalised_logistic(design, labels):
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(weights))
        weights += np.linalg.solve(hessian, design.T @ (labels - probs) - weights)
    return weights


def connected_components(edges):
    components = {team: {team} for edge in edges for team in edge if team is not None}
    for src, dst in edges:
        if (
            src is not None
            and dst is not None
            and components[src] is not components[dst]
        ):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        (team, min(component), len(component)) for team, component in components.items()
    ]


def random_season(seed, num_games, num_teams, dates):
    """Generate synthetic games in which team ``t`` has a true strength of ``t`` points."""
    rng = random.Random(seed)
    pairs = (rng.sample(range(num_teams), 2) for _ in range(num_games))
    return [
        make_game(
            game_id,
            home,
            home + rng.randrange(50, 62),
            away,
            away + rng.randrange(47, 59),
            rng.choice(dates),
        )
        for game_id, (home, away) in enumerate(pairs)
    ]


def test_schedule_components(spark, tables, all_games):
    expected = connected_components(
        [(row["home_id"], row["away_id"]) for row in all_games]
    )
    assert_rows(quality.schedule_components(spark, tables), expected)


def test_schedule_components_on_path_and_star_graphs(spark, as_if_large):
    ids = random.Random(1).sample(range(10**6), 400)
    edges = [
        *pairwise(ids[:300]),
        *[(ids[300], leaf) for leaf in ids[301:]],
        (-5, -5),
        (-6, None),
    ]
    games = make_games_df(
        spark,
        [
            make_game(game_id, home, 1, away, 0)
            for game_id, (home, away) in enumerate(edges)
        ],
    )
    assert_rows(network.schedule_components(games), connected_components(edges))


def test_least_squares_ratings(spark, tables, clean):
    teams, design = design_matrix(clean)
    *ratings, home_advantage = fit_ridge(
        design, np.array([row["margin"] for row in clean]), 5
    )
    expected = [
        (*row, home_advantage)
        for row in zip(teams, np.abs(design).sum(axis=0), ratings, strict=True)
    ]
    assert_rows(
        rating_systems.least_squares_ratings(spark, tables), expected, tolerance=1e-6
    )


def expected_strengths(decided_games):
    teams, design = design_matrix(decided_games)
    results = design * np.sign([[row["margin"]] for row in decided_games])
    strengths = np.exp(fit_penalised_logistic(results, np.ones(len(decided_games))))
    rows = zip(
        teams,
        (results > 0).sum(axis=0),
        (results < 0).sum(axis=0),
        strengths,
        strict=True,
    )
    return {
        team: (wins, defeats, pytest.approx(strength, rel=1e-3))
        for team, wins, defeats, strength in rows
    }


def test_paired_comparison_ratings(spark, tables, clean):
    actual = {
        team: tuple(stats)
        for team, *stats in rating_systems.paired_comparison_ratings(
            spark, tables
        ).collect()
    }
    assert actual == expected_strengths([row for row in clean if row["margin"] != 0])


def test_paired_comparison_with_unbeaten_team(spark):
    wins = [(1, 2)] * 300 + [(2, 3)] * 40 + [(3, 2), (8, 9)]
    games = make_clean_games_df(
        spark,
        [
            make_game(game_id, home, 9, away, 0)
            for game_id, (home, away) in enumerate(wins)
        ],
    )
    actual = {
        team: tuple(stats)
        for team, *stats in team_strengths.paired_comparison_ratings(games).collect()
    }
    assert actual == expected_strengths(
        [{"home_id": home, "away_id": away, "margin": 9} for home, away in wins]
    )


def test_league_elo_across_arrow_batches(spark, tables):
    elo = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    for row in sorted(
        fetch_sql_rows(LEAGUE_GAMES, tables), key=lambda row: row["row_no"]
    ):
        home, away = (
            (row["league_id"], row[side] or "") for side in ("home_team", "away_team")
        )
        if (
            home != away
            and home[1].strip()
            and away[1].strip()
            and None not in (row["home_score"], row["away_score"])
        ):
            result = (np.sign(row["home_score"] - row["away_score"]) + 1) / 2
            delta = 20 * (result - 1 / (1 + 10 ** ((elo[away] - elo[home]) / 400)))
            elo[home], elo[away] = elo[home] + delta, elo[away] - delta
            game_counts.update([home, away])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(
            leagues.league_elo_ratings(spark, tables),
            [(*key, game_counts[key], elo[key]) for key in game_counts],
        )


def test_fit_ridge_multi(spark, tables, all_games, team_table):
    stats = {
        row["team_id"]: [row[name] for name in models.TEAM_STAT_FEATURES]
        for row in team_table
    }
    scored_games = [
        row for row in all_games if None not in (row["home_score"], row["away_score"])
    ]
    features = np.array(
        [
            np.subtract(stats[row["home_id"]], stats[row["away_id"]])
            for row in scored_games
        ]
    )
    margins = np.array([row["home_score"] - row["away_score"] for row in scored_games])
    coefficients = fit_ridge(features, margins, 1)
    rmse = math.sqrt(
        np.mean((margins - features @ coefficients[:-1] - coefficients[-1]) ** 2)
    )
    expected = [
        (*term, rmse)
        for term in zip(
            [*models.TEAM_STAT_FEATURES, "intercept"], coefficients, strict=True
        )
    ]
    assert_rows(models.fit_ridge_multi(spark, tables), expected, tolerance=1e-8)


def test_win_probability(spark, tables, clean):
    decided = [row for row in clean if row["margin"] != 0]
    design = np.array([[1, row["rating_diff"]] for row in decided])
    labels = [row["margin"] > 0 for row in decided]
    home_advantage, slope = fit_penalised_logistic(design, np.array(labels, float))
    ratings_sql = statement(
        CLEAN,
        "SELECT team_id, sum(margin) / (count(*) + 5) AS rating FROM played GROUP BY ALL",
    )
    ratings = {
        row["team_id"]: row["rating"] for row in fetch_sql_rows(ratings_sql, tables)
    }
    expected = []
    for row in fetch_sql_rows("FROM matchups", tables):
        team1_rating = ratings.get(row["team1_id"])
        team2_rating = ratings.get(row["team2_id"])
        rating_diff = (
            0 if None in (team1_rating, team2_rating) else team1_rating - team2_rating
        )
        expected.append(
            (
                row["game_id"],
                1 / (1 + math.exp(-slope * rating_diff)),
                slope,
                home_advantage,
            )
        )
    assert_rows(models.win_probability(spark, tables), expected)


def test_approx_schedule_coverage_is_within_tolerance(spark, tables, clean):
    pairs_by_period = defaultdict(list)
    for row in clean:
        for period in (
            ("month", row["month_start"]),
            ("season", date(row["season"], 1, 1)),
            ("all", None),
        ):
            pairs_by_period[period].append(frozenset((row["home_id"], row["away_id"])))
    approx = partial(pytest.approx, rel=0.05, abs=2)
    expected = {
        period: (len(pairs), approx(len(set().union(*pairs))), approx(len(set(pairs))))
        for period, pairs in pairs_by_period.items()
    }
    assert {
        row[:2]: row[2:]
        for row in quality.approx_schedule_coverage(spark, tables).collect()
    } == expected


def schedule_adjusted_ratings(games, teams):
    opponents = defaultdict(list)
    total_margin = Counter()
    for row in games:
        for side, other_side in (("home", "away"), ("away", "home")):
            opponents[row[f"{side}_id"]].append(row[f"{other_side}_id"])
            total_margin[row[f"{side}_id"]] += (row[f"{side}_score"] or 0) - (
                row[f"{other_side}_score"] or 0
            )
    ratings = base = {
        team: total_margin[team] / (len(opponents[team]) + 5) for team in teams
    }
    for _ in range(5):
        ratings = {
            t: base[t]
            + 0.3 * np.mean([ratings.get(opp, 0) for opp in opponents[t]] or [0])
            for t in teams
        }
    return ratings


def test_dynamic_ratings_match_reference_bayesian_filter(spark):
    rows = random_season(3, 150, 10, ["9/5/2023", "10/5/2023", "3/5/2024"]) + [
        make_game(900, 40, 700, 3, 50, "10/9/2023")
    ]
    games = make_clean_games_df(spark, rows)
    scale = MarginScale.of(games)
    game_rows = games.collect()
    noise_var = scale.deviation**2 / 2
    prior_var = scale.deviation**2 / 4
    estimates, game_counts, idle_months, expected = {}, Counter(), {}, []
    for month in [
        date(2023 + (month_num < 9), month_num, 1)
        for month_num in (9, 10, 11, 12, 1, 2, 3)
    ]:
        margins_by_pair = defaultdict(list)
        for row in game_rows:
            if row.played_on.replace(day=1) == month:
                margin = row.home_score - row.away_score - scale.centre
                margins_by_pair[row.home_id, row.away_id].append(
                    np.clip(margin, -3 * scale.deviation, 3 * scale.deviation)
                )
        estimates = {
            team: (mean, variance + prior_var * 0.4**2 / 12)
            for team, (mean, variance) in estimates.items()
        }
        estimates = {
            team: (0.0, prior_var) for pair in margins_by_pair for team in pair
        } | estimates
        precision = {team: 1 / variance for team, (_, variance) in estimates.items()}
        weighted_sum = {
            team: mean / variance for team, (mean, variance) in estimates.items()
        }
        idle_months = {team: months + 1 for team, months in idle_months.items()}
        for (home, away), margins in margins_by_pair.items():
            for team, opponent, margin in (
                (home, away, np.mean(margins)),
                (away, home, -np.mean(margins)),
            ):
                observation_var = noise_var / len(margins) + estimates[opponent][1]
                precision[team] += 1 / observation_var
                weighted_sum[team] += (
                    margin + estimates[opponent][0]
                ) / observation_var
                game_counts[team] += len(margins)
                idle_months[team] = 0
        estimates = {
            team: (weighted_sum[team] / precision[team], 1 / precision[team])
            for team in estimates
        }
        for team, (mean, variance) in estimates.items():
            expected.append(
                (
                    month,
                    team,
                    game_counts[team],
                    idle_months[team],
                    mean,
                    math.sqrt(variance),
                )
            )
    assert_rows(dynamic_ratings(games), expected)
    assert (
        np.corrcoef(range(10), [estimates[team][0] for team in range(10)])[0, 1] > 0.8
    )
    new_team_stddevs = [row[-1] for row in expected if row[1] == 40]
    assert len(new_team_stddevs) == 6 and all(np.diff(new_team_stddevs) > 0)


def test_dynamic_ratings_include_months_without_games(spark):
    games = make_clean_games_df(
        spark,
        [make_game(1, 1, 9, 2, 3, "1/31/2020"), make_game(2, 1, 4, 2, 8, "1/5/2023")],
    )
    summary = (
        dynamic_ratings(games)
        .groupBy("team_id")
        .agg({"month_start": "count", "idle_months": "max"})
    )
    assert_rows(
        summary.select("team_id", "count(month_start)", "max(idle_months)"),
        [(1, 37, 35), (2, 37, 35)],
    )


def test_margin_model_outperforms_rating_diff_baseline(spark, test_data, tmp_path):
    tables = str(test_data / "sf0.01")
    result = models.feature_margin_model(spark, tables, str(tmp_path))
    holdout_sql = statement(
        PREGAME, "SELECT game_id, margin, rating_diff FROM pregame WHERE season >= 2024"
    )
    assert_rows(
        result.drop("predicted_margin"),
        [row.values() for row in fetch_sql_rows(holdout_sql, tables)],
    )
    errors = np.array(
        [
            (row.margin - row.predicted_margin, row.margin - row.rating_diff)
            for row in result.collect()
        ]
    )
    model_mae, baseline_mae = np.abs(errors).mean(axis=0)
    assert model_mae < 0.97 * baseline_mae
    assert_rows(
        spark.read.parquet(str(tmp_path / "errors")),
        [(len(errors), model_mae, baseline_mae)],
    )
    model = MarginModel.load(spark, tmp_path / "model")
    features = margin_features(
        materialize_clean_games(spark, tables), model.scale
    ).filter("year(played_on) >= 2024")
    assert_rows(
        features.select("game_id", model.linear.predict()),
        result.drop("margin", "rating_diff").collect(),
    )


def test_margin_model_does_not_leak_same_day_or_future_results(spark, tmp_path):
    rows = random_season(
        4,
        300,
        8,
        ["5/1/2023", "5/9/2023", "6/1/2023", "5/1/2024", "5/2/2024", "5/3/2024"],
    )
    modified_rows = [
        row | {"home_pts": "0"} if row["game_date"] in ("5/2/2024", "5/3/2024") else row
        for row in rows
    ]
    before, after = (
        {
            row.game_id: row.predicted_margin
            for row in models.feature_margin_model(spark, tables_dir).collect()
        }
        for tables_dir in (
            write_tables(tmp_path / "a", games=rows),
            write_tables(tmp_path / "b", games=modified_rows),
        )
    )
    affected_dates = {
        rows[game_id]["game_date"]
        for game_id in before
        if abs(before[game_id] - after[game_id]) > 1e-9
    }
    assert affected_dates == {"5/3/2024"}


def test_margin_model_falls_back_to_rating_diff_without_training_games(spark, tmp_path):
    tables = write_tables(
        tmp_path, games=random_season(5, 30, 4, ["5/1/2024", "5/2/2024"])
    )
    result = models.feature_margin_model(spark, tables).collect()
    assert len(result) == 30 and all(
        row.predicted_margin == row.rating_diff for row in result
    )


def test_win_probability_defaults_to_half_without_games(spark, tables_without_games):
    assert {
        row[1:] for row in models.win_probability(spark, tables_without_games).collect()
    } == {(0.5, 0.0, 0.0)}
