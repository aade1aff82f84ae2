"""Tests for ratings, predictions and published runs, using a small league with hand-calculated results."""

import csv
import json
import math
import statistics
from dataclasses import astuple

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, col, lit

from matchrank import (
    ForecastOptions,
    RunArchive,
    forecast,
    rank_teams,
    run_forecast,
    team_ratings,
)
from matchrank.cli import main
from matchrank.operators.prediction import (
    prediction_report,
    with_outcome,
    with_signed_margin,
)
from matchrank.operators.ridge import fit_linear, fit_ridge
from matchrank.operators.sides import without_team_ids
from matchrank.operators.teams import team_aggregates
from matchrank.plans import forecasts, quality
from matchrank.plans.inputs import load_clean_games
from matchrank.sources import outputs
from matchrank.sources.outputs import (
    RequestArchive,
    read_predictions,
    write_predictions,
)
from matchrank.sources.tables import create_small_df
from tests.compare import assert_rows
from tests.made_up import (
    SMALL_MATCHUPS,
    SMALL_LEAGUE,
    BASE_TIMESTAMP,
    make_game,
    make_games_df,
    make_matchups_df,
    write_tables,
)

STAMP = "20250520_080000"


@pytest.fixture
def data_dir(tmp_path):
    directory = tmp_path / "data"
    directory.mkdir()
    for name, rows in (("Train.csv", SMALL_LEAGUE), ("Test.csv", SMALL_MATCHUPS)):
        with (directory / name).open("w", newline="") as file:
            writer = csv.DictWriter(file, rows[-1])
            writer.writeheader()
            writer.writerows(rows)
    return directory


def select_predictions(predictions):
    return predictions.select("GameID", "PredictedWinner", "Team1_WinMargin")


def test_team_ratings_returns_all_stats(spark):
    expected = [
        (
            1,
            "Ash",
            3,
            2,
            1,
            2 / 3,
            24,
            52 / 3,
            20 / 3,
            2,
            1,
            3,
            14,
            20 / 3,
            2.5,
            2.4169825,
        ),
        (
            2,
            "Birch",
            3,
            1,
            2,
            1 / 3,
            67 / 3,
            73 / 3,
            -2,
            1,
            2,
            0,
            -3,
            -2,
            -0.75,
            -0.2911775,
        ),
        (
            3,
            "Cedar",
            3,
            1,
            2,
            1 / 3,
            21,
            65 / 3,
            -2 / 3,
            2,
            1,
            -1,
            0,
            -2 / 3,
            -0.25,
            -0.2449775,
        ),
        (4, "Dune", 1, 0, 1, 0, 16, 28, -12, 0, 1, 0, -12, -12, -2, -2.0736575),
    ]
    assert_rows(team_ratings(make_games_df(spark, SMALL_LEAGUE)), expected)


def test_ratings_are_independent_of_team_key_and_partitioning(spark):
    games = make_games_df(spark, SMALL_LEAGUE)
    by_id = (
        team_ratings(games, alpha=0, sos_weight=0.5, sos_iters=2)
        .drop("team_id")
        .collect()
    )
    by_name = team_ratings(
        without_team_ids(games).repartition(4), alpha=0, sos_weight=0.5, sos_iters=2
    )
    assert_rows(by_name.drop("team_id"), by_id)
    assert all(team.rating_shrunk == team.rating for team in by_id)


def test_rank_teams_breaks_ties_by_name(spark):
    rankings = rank_teams(
        team_ratings(make_games_df(spark, SMALL_LEAGUE), sos_iters=1), "rating_sos"
    )
    expected = [
        (1, "Ash", 2.325),
        (2, "Birch", -0.275),
        (3, "Cedar", -0.275),
        (4, "Dune", -2.075),
    ]
    assert_rows(rankings.drop("team_id"), expected)


def test_teams_are_keyed_by_name_when_one_id_column_is_missing(spark):
    teams = team_aggregates(
        make_games_df(
            spark, [*SMALL_LEAGUE, make_game(6, 1, 5, 9, 0, away_team=" ")]
        ).drop("away_id")
    )
    assert_rows(
        teams.select("team_id", "games_played"),
        [("Ash", 4), ("Birch", 3), ("Cedar", 3), ("Dune", 1)],
    )


def test_missing_score_is_loss_for_both_teams_and_valid_score_still_counts(spark):
    teams = team_aggregates(
        make_games_df(spark, [*SMALL_LEAGUE, make_game(6, 1, 10, 4, "abc")])
    ).filter("team_id IN (1, 4)")
    columns = ["team", "losses", "avg_margin", "home_avg_margin", "away_avg_margin"]
    assert_rows(
        teams.select(*columns), [("Ash", 2, 7.5, None, 14), ("Dune", 2, -11, 0, None)]
    )


def test_default_forecast_from_csv_files(spark, data_dir, tmp_path):
    summary = run_forecast(spark, data_dir, tmp_path / "out")
    archive = RunArchive(spark, tmp_path / "out")
    assert astuple(summary) == (archive.stamps()[0], 5, 5, 4, None)
    assert_rows(archive.summaries().select(*vars(summary)), [astuple(summary)])
    winners = ["Ash", "Cedar", "Ash", "Yew", "Cedar"]
    margins = [3.25, -1.75, 2.5, 0, -0.5]
    assert_rows(
        select_predictions(archive.predictions()),
        zip(map(str, range(101, 106)), winners, margins, strict=True),
    )
    assert_rows(
        archive.rankings(),
        [(1, "Ash", 2.5), (2, "Cedar", -0.25), (3, "Birch", -0.75), (4, "Dune", -2)],
    )
    lines = (
        next((tmp_path / "out/latest/predictions").glob("*.csv"))
        .read_text()
        .splitlines()
    )
    assert (
        lines[0] == "GameID,Team1,Team2,PredictedWinner,PredictedMargin,Team1_WinMargin"
    )
    assert "105, Birch ,Cedar,Cedar,0.5,-0.5" in lines


def test_cli_linear_forecast(spark, data_dir, tmp_path, capsys):
    dir_args = ["--data-dir", str(data_dir), "--out-dir", str(tmp_path / "out")]
    assert (
        main(["forecast", *dir_args, "--model-type", "linear", "--stamp", STAMP], spark)
        == 0
    )
    fit = json.loads(capsys.readouterr().out)["fit"]
    assert list(fit.values()) == pytest.approx(
        [5, 0, 75 / 28, -1.878571, 6.996176, 0.459513], abs=1e-6
    )
    winners = ["Ash", "Cedar", "Zed", "Zed", "Cedar"]
    margins = [6.83, -6.57, -1.88, -1.88, -3.22]
    expected = zip(range(101, 106), winners, margins, strict=True)
    assert_rows(
        select_predictions(
            RunArchive(spark, tmp_path / "out").predictions(STAMP, "BIGINT")
        ),
        expected,
    )
    assert main(["forecast", *dir_args, "--matchup-file", "Cup.csv"], spark) == 1
    assert "Cup.csv does not exist" in capsys.readouterr().err


def test_matchups_without_ids_join_on_untrimmed_name_and_omit_game_id(
    spark, data_dir, tmp_path
):
    (data_dir / "Derbies.csv").write_text("TeamA,TeamB\nBirch,Ash\n Birch ,Cedar\n")
    run_forecast(spark, data_dir, tmp_path / "out", ForecastOptions("linear"))
    expected = [
        ("Birch", "Ash", "Ash", 10.58, -10.58),
        (" Birch ", "Cedar", "Cedar", 1.88, -1.88),
    ]
    assert_rows(RunArchive(spark, tmp_path / "out").predictions(), expected)


def test_feature_hooks_transform_games_and_add_unpublished_columns(spark, tmp_path):
    def keep_first_game(games):
        return games.filter("game_id = 1")

    def add_rating_column(matchups, stats, rating_col):
        return matchups.withColumn(f"team1_{rating_col}", lit(stats.count()))

    tables_dir = write_tables(
        tmp_path / "tables", games=SMALL_LEAGUE, matchups=SMALL_MATCHUPS[:1]
    )
    result = forecasts.feature_hooks(
        spark, tables_dir, str(tmp_path), keep_first_game, add_rating_column
    )
    assert_rows(result, [(101, "Ash", "Birch", "Ash", 3.33, 3.33, 2)])
    assert_rows(
        read_predictions(spark, tmp_path / "predictions"),
        [("101", "Ash", "Birch", "Ash", 3.33, 3.33)],
    )


def test_predicted_winner_uses_unrounded_margin(spark):
    predictions = with_outcome(make_matchups_df(spark, SMALL_MATCHUPS[:1]), lit(-0.001))
    assert_rows(select_predictions(prediction_report(predictions)), [(101, "Birch", 0)])


def test_signed_margin_is_derived_from_predicted_winner(spark):
    schema = "team1 STRING, PredictedWinner STRING, PredictedMargin DOUBLE"
    predictions = create_small_df(
        spark, [("Ash", "Ash", 2.0), ("Ash", "Birch", 3.0), (None, None, 1.0)], schema
    )
    assert_rows(
        with_signed_margin(predictions).select("Team1_WinMargin"), [(2,), (-3,), (1,)]
    )
    assert (
        prediction_report(predictions.withColumn("team2", lit("Birch"))).columns[-1]
        == "Team1_WinMargin"
    )
    with pytest.raises(ValueError, match="PredictedMargin"):
        with_signed_margin(predictions.drop("PredictedMargin"))


def test_ridge_fit_matches_mllib(spark):
    x = [3.25, -0.5, -2.75, 3.25, 1.75]
    y = [10.0, 0.0, -14.0, -4.0, 12.0]
    train_df = create_small_df(
        spark, list(zip(x, y, strict=True)), "rating_diff DOUBLE, margin DOUBLE"
    )
    # MLlib divides the squared error by the number of rows and standardises the label.
    regression = LinearRegression(
        labelCol="margin", standardization=False, regParam=statistics.pstdev(y) / len(y)
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(array("rating_diff")))
    )
    expected = (
        5,
        0,
        model.coefficients[0],
        model.intercept,
        model.summary.rootMeanSquaredError,
        model.summary.r2,
    )
    assert_rows(fit_ridge(train_df), [expected])


def test_linear_fit_is_numerically_stable_with_large_feature_offset(spark):
    train_df = create_small_df(
        spark, [(1e9 + x, 2.0 * x) for x in range(10)], "x DOUBLE, y DOUBLE"
    )
    model, _ = fit_linear(train_df, ["x"], col("y"))
    assert model.coefficients["x"] == pytest.approx(165 / 83.5)


def test_ridge_fit_handles_degenerate_inputs(spark):
    rows = [
        ("one", 2.0, 3.0),
        ("none", 1.0, None),
        ("flat_x", 4.0, 1.0),
        ("flat_x", 4.0, 3.0),
    ]
    rows += [("flat_y", float(x), 0.1) for x in range(30)]
    fits = fit_ridge(
        create_small_df(spark, rows, "case STRING, rating_diff DOUBLE, margin DOUBLE"),
        ["case"],
    )
    expected = [
        ("one", 1, 0, 0, 3, 0, None),
        ("flat_x", 2, 0, 0, 2, 1, 0),
        ("flat_y", 30, 0, 0, 0.1, 0, 1),
    ]
    assert_rows(fits, [*expected, ("none", 0, 1, None, None, None, None)])


@pytest.mark.parametrize(
    "options",
    [
        {"model_type": "Linear"},
        {"rating_col": "wins"},
        {"alpha": -1},
        {"alpha": math.nan},
        {"sos_weight": math.inf},
    ],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        ForecastOptions(**options)


def test_all_requested_sos_iterations_run(spark):
    rows = [
        make_game(team, team, "1e40" if team == 0 else 0, team + 1, 0)
        for team in range(18)
    ]
    shrunk = expected = [1e40 / 6, -1e40 / 7] + [0] * 17
    for _ in range(16):
        opponent_ratings = [
            [expected[other] for other in (team - 1, team + 1) if 0 <= other < 19]
            for team in range(19)
        ]
        expected = [
            base + 0.01 * statistics.mean(opponents)
            for base, opponents in zip(shrunk, opponent_ratings, strict=True)
        ]
    ratings_df = team_ratings(make_games_df(spark, rows), sos_weight=0.01, sos_iters=16)
    assert_rows(ratings_df.select("team_id", "rating_sos"), enumerate(expected))


def test_sos_iterations_stop_on_convergence(spark):
    ratings_df = team_ratings(
        make_games_df(spark, [make_game(1, 1, 6, 2, 0)]),
        sos_weight=2.0**-20,
        sos_iters=10**9,
    )
    assert_rows(
        ratings_df.select("rating_sos"),
        [(1 / (1 + 2.0**-20),), (-1 / (1 + 2.0**-20),)],
        tolerance=1e-15,
    )


def test_prediction_report_recomputes_stale_signed_margin(spark):
    schema = "team1 STRING, team2 STRING, PredictedWinner STRING, PredictedMargin DOUBLE, Team1_WinMargin DOUBLE"
    rows = [
        ("Ash", "Birch", "Birch", 3.0, 999.0),
        ("Elm", "Elm", "Elm", 2.0, -2.0),
        ("Elm", "Elm", "Elm", 4.0, -1.0),
    ]
    assert_rows(
        prediction_report(create_small_df(spark, rows, schema)).select(
            "Team1_WinMargin"
        ),
        [(-3,), (-2,), (4,)],
    )


def test_latest_run_stays_consistent_when_any_rename_fails(
    spark, tmp_path, monkeypatch
):
    games = make_games_df(spark, SMALL_LEAGUE)
    matchups = make_matchups_df(spark, SMALL_MATCHUPS[:1])
    first = forecast(games, matchups)
    second = forecast(games, matchups, ForecastOptions(alpha=10))
    for num_renames, expected in enumerate([(3.25, 2.5), (3.25, 2.5), (2, 20 / 13)]):
        archive, renames_left = (
            RunArchive(spark, tmp_path / str(num_renames)),
            [outputs.rename] * num_renames,
        )

        def read_latest(archive=archive):
            return (
                archive.predictions().first().Team1_WinMargin,
                archive.rankings().filter("Rank = 1").first().Rating,
            )

        forecasts.publish(first, archive, STAMP)
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(
                outputs,
                "rename",
                lambda *args, renames_left=renames_left: renames_left.pop()(*args),
            )
            forecasts.publish(second, archive, "20250521_080000")
        assert read_latest() == pytest.approx(expected)
        forecasts.publish(second, archive, "20250521_080000")
        assert read_latest() == pytest.approx((2, 20 / 13))


def test_archive_retains_history_and_ignores_incomplete_run(spark, tmp_path):
    games = make_games_df(spark, SMALL_LEAGUE)
    matchups = make_matchups_df(spark, SMALL_MATCHUPS[:1])
    first = forecast(games, matchups)
    second = forecast(games, matchups, ForecastOptions(alpha=10))
    archive = RunArchive(spark, tmp_path)
    later_stamp = "20250521_080000"
    forecasts.publish(first, archive, STAMP)
    write_predictions(
        prediction_report(second.predictions),
        archive.folder("predictions", later_stamp),
    )
    assert archive.stamps() == [STAMP]
    assert_rows(select_predictions(archive.predictions()), [("101", "Ash", 3.25)])
    forecasts.publish(second, archive, later_stamp)
    forecasts.publish(first, archive, STAMP)
    archived_df = (
        archive.contents().filter("team = 'Ash'").select("stored_as", "points")
    )
    assert_rows(
        archived_df,
        [
            (STAMP, 3.25),
            (STAMP, 2.5),
            (later_stamp, 2),
            (later_stamp, 20 / 13),
            ("latest", 2),
            ("latest", 20 / 13),
        ],
    )
    with pytest.raises(ValueError, match="YYYYMMDD_HHMMSS"):
        forecasts.publish(first, archive, "../elsewhere")


def test_requests_are_stored_by_run_with_rejection_reasons(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(forecasts, "_REQUESTS_PER_GROUP", 2)
    options = [{}, {"alpha": 0.0}, {"alpha": -1.0}, {"model_type": "linear"}]
    requests = [
        {"run_id": run_id, "requested_at": BASE_TIMESTAMP, **option}
        for run_id, option in enumerate(options)
    ]
    rows = {
        "games": [make_game(1, 1, 12, 2, None)],
        "matchups": SMALL_MATCHUPS[:1],
        "run_requests": requests,
    }
    result = forecasts.forecast_requested_runs(
        spark, write_tables(tmp_path / "tables", **rows), str(tmp_path)
    )
    assert_rows(result.select("run_id", "Team1_WinMargin"), [(0, 4), (1, 24)])
    assert_rows(
        RequestArchive(spark, tmp_path).rankings(1, "20250309_023000"),
        [(1, "Ash", 12), (2, "Birch", -12)],
    )
    statuses = spark.read.parquet(str(tmp_path / "requests")).select("run_id", "status")
    assert_rows(
        statuses, [(0, "ok"), (1, "ok"), (2, "bad_alpha"), (3, "no_scored_games")]
    )


def test_request_without_matchups_still_ranks_teams(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        games=SMALL_LEAGUE,
        run_requests=[{"run_id": 7, "requested_at": BASE_TIMESTAMP}],
    )
    assert_rows(forecasts.forecast_requested_runs(spark, tables_dir, str(tmp_path)), [])
    assert RequestArchive(spark, tmp_path).rankings(7, "20250309_023000").count() == 4


def test_rejected_rows_are_quarantined_unchanged(spark, tmp_path):
    rows = [
        make_game(1, 1, 3, 2, 1),
        make_game(1, 1, 3, 2, 1),
        make_game(2, 1, "", 2, 1),
        make_game(2, 1, "", 2, 1),
        make_game(3, 1, 1, 1, 1),
    ]
    quality.validate_games(
        spark, write_tables(tmp_path / "tables", games=rows), str(tmp_path)
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "clean_games")).select(
            "game_id", "home_score"
        ),
        [(1, 3)],
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "game_id", "home_pts", "status"
    )
    assert_rows(
        quarantine, [(2, "", "bad_score"), (2, "", "bad_score"), (3, "1", "same_team")]
    )


def test_stored_clean_games_are_reused_until_source_changes(spark, tmp_path):
    tables_dir = write_tables(tmp_path, games=SMALL_LEAGUE)
    quality.validate_games(spark, tables_dir, tables_dir)
    assert all(
        "clean_games" in path
        for path in load_clean_games(spark, tables_dir).inputFiles()
    )
    write_tables(tmp_path, games=SMALL_LEAGUE[:2])
    assert load_clean_games(spark, tables_dir).count() == 2
