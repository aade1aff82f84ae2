"""Check job output rows and schemas against plain Python reference implementations on a synthetic league."""

import csv
import itertools
import math
from collections import Counter
from statistics import fmean

import pytest

from matchrank import ForecastOptions, RunArchive, run_forecast
from matchrank.operators import title_odds
from matchrank.plans import (
    features,
    forecasts,
    models,
    promotion,
    quality,
    rating_systems,
)
from matchrank.plans import ratings as rating_jobs
from matchrank.streaming import FrozenModel
from tests import plain_league as plain
from tests.compare import assert_rows, assert_table
from tests.made_up import BASE_TIMESTAMP, make_game, make_matchup, write_tables
from tests.plain_league import (
    MATCHUPS,
    GAMES,
    TEST,
    TRAIN,
    build_predictor,
    ratings,
    results,
    evaluate_predictor,
)

SOS_ITERATIONS = {"rating_shrunk": 0, "rating_sos": 5}
VARIANTS = list(itertools.product(["baseline", "linear"], SOS_ITERATIONS))
METRICS_SCHEMA = "test_games BIGINT, mae DOUBLE, rmse DOUBLE, winner_accuracy DOUBLE"
PREDICTIONS_SCHEMA = "GameID BIGINT, Team1 STRING, Team2 STRING, PredictedWinner STRING, PredictedMargin DOUBLE, Team1_WinMargin DOUBLE"
RESULTS_BY_TEAM = results(GAMES)
ROWS = {
    "games": [
        make_game(g.id, g.home, 50 + g.margin, g.away, 50, f"{g.day:%m/%d/%Y}")
        | {"home_team": f"T{g.home}", "away_team": f"T{g.away}"}
        for g in GAMES
    ],
    "matchups": [
        make_matchup(
            n,
            a,
            b,
            team1=f"T{a}",
            team2=f"T{b}",
            team1_conf=plain.conference(a),
            team2_conf=plain.conference(b),
        )
        for n, (a, b) in enumerate(MATCHUPS)
    ],
}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("league"), **ROWS)


def predictions(predict):
    margins = [
        (n, f"T{team1}", f"T{team2}", predict(team1, team2))
        for n, (team1, team2) in enumerate(MATCHUPS)
    ]
    return [
        (n, team1, team2, team1 if m >= 0 else team2, round(abs(m), 2), round(m, 2))
        for n, team1, team2, m in margins
    ]


def count_wins(team):
    return sum(margin > 0 for *_, margin in RESULTS_BY_TEAM.get(team, []))


def margins_against(team, opponent):
    return [
        margin for _, opp, margin in RESULTS_BY_TEAM.get(team, []) if opp == opponent
    ]


@pytest.mark.parametrize(
    "dropped", [(), ("home_id", "away_id")], ids=["by_id", "by_name"]
)
@pytest.mark.parametrize(("model", "rating_col"), VARIANTS)
def test_run_forecast_from_csv_files(spark, tmp_path, model, rating_col, dropped):
    for filename, rows in (
        ("Train.csv", ROWS["games"]),
        ("Test.csv", ROWS["matchups"]),
    ):
        with (tmp_path / filename).open("w", newline="") as file:
            writer = csv.DictWriter(
                file,
                [key for key in rows[0] if key not in dropped],
                extrasaction="ignore",
            )
            writer.writeheader()
            writer.writerows(rows)
    run_forecast(spark, tmp_path, tmp_path / "out", ForecastOptions(model, rating_col))
    archive = RunArchive(spark, tmp_path / "out")
    team_ratings = ratings(GAMES, passes=SOS_ITERATIONS[rating_col])
    assert_table(
        archive.predictions(id_type="BIGINT"),
        PREDICTIONS_SCHEMA,
        predictions(build_predictor(model, GAMES, team_ratings)),
    )
    expected_rankings = [
        (rank, f"T{team}", team_ratings[team])
        for team, rank in plain.rank_teams(team_ratings).items()
    ]
    assert_table(
        archive.rankings(), "Rank BIGINT, Team STRING, Rating DOUBLE", expected_rankings
    )


def test_elo_ratings(spark, league):
    history = plain.elo_history(GAMES)
    expected = [
        (t, len(RESULTS_BY_TEAM[t]), history[-1][t], max(month[t] for month in history))
        for t in RESULTS_BY_TEAM
    ]
    schema = "team_id BIGINT, games_played BIGINT, elo DOUBLE, peak_elo DOUBLE"
    assert_table(rating_systems.elo_ratings(spark, league), schema, expected)


def test_bayesian_shrinkage(spark, league):
    expected = [(team, *stats) for team, stats in plain.bayesian_ratings(GAMES).items()]
    schema = "team_id BIGINT, games_played BIGINT, avg_margin DOUBLE, alpha DOUBLE, rating_bayes DOUBLE"
    assert_table(
        rating_systems.bayesian_shrinkage(spark, league),
        f"{schema}, rating_sd DOUBLE",
        expected,
    )


def test_win_graph_ratings(spark, league):
    lost_to = {
        team: [opp for _, opp, margin in games if margin < 0]
        for team, games in RESULTS_BY_TEAM.items()
    }
    pagerank = dict.fromkeys(RESULTS_BY_TEAM, 1 / len(RESULTS_BY_TEAM))
    for _ in range(20):
        prev_pagerank, pagerank = pagerank, dict.fromkeys(
            RESULTS_BY_TEAM, 0.15 / len(RESULTS_BY_TEAM)
        )
        for team, out_neighbors in lost_to.items():
            for target in out_neighbors or RESULTS_BY_TEAM:
                pagerank[target] += (
                    0.85 * prev_pagerank[team] / len(out_neighbors or RESULTS_BY_TEAM)
                )
    expected = [(team, len(lost_to[team]), pagerank[team]) for team in RESULTS_BY_TEAM]
    schema = "team_id BIGINT, defeats BIGINT, credit DOUBLE"
    assert_table(rating_systems.win_graph_ratings(spark, league), schema, expected)


def test_sos_converged(spark, league):
    rating_snapshots = [ratings(GAMES, passes=iterations) for iterations in (0, 5, 60)]
    expected = [
        (team, *(snapshot[team] for snapshot in rating_snapshots))
        for team in RESULTS_BY_TEAM
    ]
    schema = (
        "team_id BIGINT, rating_shrunk DOUBLE, rating_sos DOUBLE, rating_limit DOUBLE"
    )
    assert_table(rating_jobs.sos_converged(spark, league), schema, expected)


def test_opponent_strength(spark, league):
    team_ratings = ratings(GAMES)
    opponents = {
        team: [opp for _, opp, _ in games] for team, games in RESULTS_BY_TEAM.items()
    }
    expected = [
        (team, len(ids), len(set(ids)), fmean(map(team_ratings.get, ids)))
        for team, ids in opponents.items()
    ]
    schema = "team_id BIGINT, games_played BIGINT, opponents BIGINT, opponent_strength DOUBLE"
    assert_table(rating_jobs.opponent_strength(spark, league), schema, expected)


def test_rest_days(spark, league):
    expected = []
    for team, games in RESULTS_BY_TEAM.items():
        for g, *_ in games:
            day_diffs = [(g.day - other_game.day).days for other_game, *_ in games]
            rest_days = min((days for days in day_diffs if days > 0), default=None)
            expected.append(
                (
                    g.id,
                    team,
                    g.day,
                    rest_days,
                    sum(1 <= days <= 7 for days in day_diffs),
                    day_diffs.count(0) - 1,
                )
            )
    schema = "game_id BIGINT, team_id BIGINT, played_on DATE, rest_days INT, games_last_week BIGINT"
    assert_table(
        features.rest_days(spark, league),
        f"{schema}, other_games_today BIGINT",
        expected,
    )


def test_head_to_head(spark, league):
    expected = []
    for match_id, (team1, team2) in enumerate(MATCHUPS):
        meetings = sorted(
            (g.day, g.id, margin)
            for g, opp, margin in RESULTS_BY_TEAM.get(team1, [])
            if opp == team2
        )
        outcome_counts = Counter((margin > 0) - (margin < 0) for *_, margin in meetings)
        stats = (
            (fmean(margin for *_, margin in meetings), meetings[-1][0], meetings[-1][2])
            if meetings
            else (None,) * 3
        )
        expected.append(
            (
                match_id,
                len(meetings),
                outcome_counts[1],
                outcome_counts[-1],
                outcome_counts[0],
                *stats,
            )
        )
    schema = "match_id BIGINT, meetings BIGINT, team1_wins BIGINT, team2_wins BIGINT, draws BIGINT, avg_margin DOUBLE"
    assert_table(
        features.head_to_head(spark, league),
        f"{schema}, last_played_on DATE, last_margin DOUBLE",
        expected,
    )


def test_common_opponents(spark, league):
    expected = []
    for match_id, pair in enumerate(MATCHUPS):
        common = [
            t
            for t in RESULTS_BY_TEAM
            if pair[0] != pair[1] and all(margins_against(side, t) for side in pair)
        ]
        avg_margins = [
            fmean(fmean(margins_against(side, t)) for t in common) if common else None
            for side in pair
        ]
        expected.append((match_id, len(common), *avg_margins))
    schema = "match_id BIGINT, common_opponents BIGINT, team1_margin DOUBLE, team2_margin DOUBLE"
    assert_table(features.common_opponents(spark, league), schema, expected)


def test_title_odds_match_exhaustive_enumeration(spark, league, monkeypatch):
    win_probs = [
        row.team1_win_prob
        for row in models.win_probability(spark, league).orderBy("match_id").collect()
    ]
    fixture_counts = Counter(itertools.chain(*MATCHUPS))
    title_probs = Counter()
    expected_wins = Counter()
    records = {
        team: (
            count_wins(team),
            len(RESULTS_BY_TEAM.get(team, [])) + fixture_counts[team],
        )
        for team in sorted(fixture_counts)
    }
    conferences = [[team for team in records if team % 3 == i] for i in range(3)]
    match_outcomes = [
        ((team1, prob), (team2, 1 - prob))
        for (team1, team2), prob in zip(MATCHUPS, win_probs, strict=True)
    ]
    for scenario in itertools.product(*match_outcomes):
        wins, scenario_prob = Counter(team for team, _ in scenario), math.prod(
            prob for _, prob in scenario
        )
        for teams in conferences:
            title_probs[
                max(
                    teams,
                    key=lambda t, wins=wins: (records[t][0] + wins[t]) / records[t][1],
                )
            ] += scenario_prob
    for team, prob in itertools.chain(*match_outcomes):
        expected_wins[team] += prob
    odds = models.conference_title_odds(spark, league)
    expected = [
        (team, plain.conference(team), fixture_counts[team], expected_wins[team])
        for team in fixture_counts
    ]
    schema = "team_id BIGINT, conference STRING, fixtures BIGINT, expected_wins DOUBLE"
    assert_table(odds.drop("title_prob"), schema, expected)
    for team, prob in odds.select("team_id", "title_prob").collect():
        assert prob == pytest.approx(
            title_probs[team],
            abs=1e-9
            + 0.1 * math.sqrt(abs(title_probs[team] * (1 - title_probs[team]))),
        )
    monkeypatch.setattr(title_odds, "FIXTURES_PER_LANE", 2)
    assert_rows(models.conference_title_odds(spark, league), odds.collect())


def test_promotes_run_with_lowest_holdout_error(spark, tmp_path):
    configs = [
        ("baseline", 50.0, 0),
        ("linear", 1.0, 2),
        ("linear", 1.0, 2),
        ("baseline", 0.0, 3),
        ("forest", 1.0, 2),
    ]
    requests = [
        {
            "run_id": n,
            "requested_at": BASE_TIMESTAMP,
            "model_type": m,
            "rating_col": "rating_sos",
            "alpha": a,
            "sos_iters": p,
        }
        for n, (m, a, p) in enumerate(configs)
    ]
    metrics = [
        evaluate_predictor(
            build_predictor(m, TRAIN, ratings(TRAIN, a, passes=p)), TEST
        )[1:]
        for m, a, p in configs[:4]
    ]
    best_id = metrics.index(min(metrics))
    team_ratings = ratings(GAMES, configs[best_id][1], passes=configs[best_id][2])
    expected = [
        (*row, best_id, 4, *metrics[best_id][::2])
        for row in predictions(
            build_predictor(configs[best_id][0], GAMES, team_ratings)
        )
    ]
    schema = f"{PREDICTIONS_SCHEMA}, run_id BIGINT, candidates BIGINT, holdout_mae DOUBLE, holdout_accuracy DOUBLE"
    tables = write_tables(tmp_path / "tables", **ROWS, run_requests=requests)
    assert_table(
        promotion.promote_best_run(spark, tables, str(tmp_path)), schema, expected
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "candidates")).select(
            "mae", "rmse", "winner_accuracy"
        ),
        metrics,
    )
    assert_rows(
        FrozenModel(spark, next(tmp_path.glob("model/*"))).ratings(),
        team_ratings.items(),
    )
    tables = write_tables(tmp_path / "refused", **ROWS, run_requests=requests[4:])
    assert_table(promotion.promote_best_run(spark, tables, tables), schema, [])
    assert not RunArchive(spark, tables).stamps()


def test_suspect_scores(spark, tmp_path):
    rows = [
        make_game(1, 1, 10, 2, 20),
        make_game(2, 1, " 500", 2, 30),
        make_game(2, 1, " 500", 2, 30),
        make_game(3, 3, -1, None, 76),
    ]
    rows += [
        make_game(4, 1, 75, 2, "x"),
        make_game(5, 2, 0, 4, 5),
        make_game(6, 4, 1, 2, None),
    ]
    high_outlier = (
        2,
        False,
        1,
        " 500",
        500,
        "too_high",
        25,
        (1085 - 80) / 4,
        (85 - 20) / 2,
    )
    expected = [
        high_outlier,
        high_outlier,
        (3, False, 3, "-1", -1, "negative", 25, -77, None),
    ]
    expected.append((3, True, None, "76", 76, "too_high", 25, None, None))
    schema = "game_id BIGINT, is_away BOOLEAN, team_id BIGINT, score_text STRING, score DOUBLE, reason STRING, "
    schema += "median_score DOUBLE, avg_margin DOUBLE, avg_margin_without DOUBLE"
    assert_table(
        quality.suspect_scores(spark, write_tables(tmp_path, games=rows)),
        schema,
        expected,
    )


def test_suggest_team_ids(spark, tmp_path):
    names = {1: "Straße", 2: " STRASSE\u3000", 3: "Caf\xe9 Όσος", 4: " ", 5: None}
    games = [
        make_game(team, team, 1, None, 0, home_team=name, away_team="Nobody")
        for team, name in names.items()
    ]
    sides = [
        (1, "strasse"),
        (9, "strasse"),
        (None, "CAFE\u0301 ΌΣΟΣ "),
        (3, "Cafe Όσος"),
    ]
    sides += [(4, " "), (5, ""), (7, "Nobody")]
    matchups = [
        make_matchup(match_id, 1, team, team1=" Straße", team2=name)
        for match_id, (team, name) in enumerate(sides)
    ]
    suggestions = [(2, 1, names[1]), (2, 2, names[2]), (1, 3, names[3])] + [
        (0, None, None)
    ] * 4
    expected = [
        (match_id, 2, team, name or None, *suggestions[match_id])
        for match_id, (team, name) in enumerate(sides)
    ]
    schema = "match_id BIGINT, side_no INT, team_id BIGINT, team STRING, candidates BIGINT, suggested_id BIGINT"
    actual = quality.suggest_team_ids(
        spark, write_tables(tmp_path, games=games, matchups=matchups)
    )
    assert_table(actual, f"{schema}, suggested_team STRING", expected)


def test_enriched_games_keep_original_and_added_columns(spark, tmp_path):
    lines = [
        "HomeTeam,AwayTeam,HomePts,AwayPts,HomeConf,AwayConf",
        "A,B, 9,1,N,N",
        "A,B,forfeit,,N,n",
        "A, ,,0,N,",
    ]
    (tmp_path / "Train.csv").write_text("\n".join(lines))
    games = forecasts.enrich_games(spark, tmp_path / "Train.csv", tmp_path)
    expected = [
        (" 9", "scored", True, 1, -8 / 7),
        ("forfeit", "junk", False, 1, -8 / 7),
        (None, "empty", None, 1, 0),
    ]
    assert_rows(
        games.select(
            "HomePts", "score_state", "same_conference", "home_rating", "away_rating"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [quality.suspect_scores, quality.suggest_team_ids, models.conference_title_odds],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
