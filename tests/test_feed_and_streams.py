"""Tests for report merging and streaming: out-of-order data, batching, duplicates and crash recovery."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchrank.cli import main
from matchrank.operators.result_store import RatingStore, ResultStore
from matchrank.plans.feed_sql import MERGED_RESULTS
from matchrank.scaling.scratch import materialize
from matchrank.sources.incremental import FILE_ROWS_SETTING
from matchrank.streaming import (
    CorrectedRatingsStream,
    ForecastErrorStream,
    FrozenModel,
    PredictionStream,
    ReportIngestStream,
    RidgeRefitStream,
    TeamRatingsStream,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.conftest import configured
from tests.made_up import (
    EDGE_CASE_ROWS,
    SMALL_MATCHUPS,
    SMALL_LEAGUE,
    make_arrow_table,
    make_input_df,
    make_game,
    make_games_df,
    make_report,
    write_tables,
)

FIRST_REPORT = make_report(1, 0, make_game(100, 1, 30, 2, 20))
CORRECTION = make_report(4, 49, make_game(101, 4, 10, 1, 15))
STALE_LATE_REPORT = make_report(
    7, 1, make_game(101, 2, 7, None, 0), delay=timedelta(days=90)
)
MICRO_BATCHES = [
    [
        FIRST_REPORT,
        FIRST_REPORT,
        make_report(2, 48, make_game(101, 3, 10, 99, 15)),
        make_report(3, 48, {"game_id": 5}, "void"),
    ],
    [
        CORRECTION,
        make_report(5, 49, make_game(102, 1, 9, 2, 0), "test"),
        make_report(6, 50, make_game(1, 1, 0, 2, 8)),
    ],
    [FIRST_REPORT, STALE_LATE_REPORT, make_report(8, 60, make_game(103, 2, 6, 3, "?"))],
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    games = make_games_df(spark, SMALL_LEAGUE)
    return (
        FrozenModel(spark, tmp_path_factory.mktemp("model"))
        .store_ratings(games)
        .store_fit(games)
    )


def run_with_a_crash(make_job, batches, input_dir):
    """Stream ``batches``, crash after the second is written but before it is committed, then restart the job."""
    job = make_job()
    input_dir.mkdir()
    for index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(job.table, rows), input_dir / f"{index}.parquet"
        )
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("a stop made up for the test")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="a stop made up for the test"):
        job.catch_up(input_dir, files_per_batch=1)
    restarted_job = make_job()
    restarted_job.catch_up(input_dir, files_per_batch=1)
    return restarted_job


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    games = EDGE_CASE_ROWS["games"]
    reports = random.Random(0).sample(
        EDGE_CASE_ROWS["result_feed"], len(EDGE_CASE_ROWS["result_feed"])
    )
    store = ResultStore(spark, tmp_path / "store")
    store.create(make_input_df(spark, "games", games))
    for batch in (reports[:5], reports[5:], reports):
        store.merge(make_input_df(spark, "result_feed", batch))
    assert store.changes(3).isEmpty()
    assert_matches_sql(
        store.games(),
        MERGED_RESULTS,
        write_tables(tmp_path, games=games, result_feed=reports),
    )
    expected_reasons = [
        (11, "bad_kind"),
        (12, "missing_game_id"),
        (13, "missing_reported_at"),
    ]
    assert_rows(store.unusable.read().select("report_id", "reason"), expected_reasons)
    assert_rows(store.conflicts.read().groupBy("game_id").count(), [(8, 2), (17, 3)])


def test_totals_recover_after_crash_and_retract_outlier_without_precision_loss(
    spark, tmp_path
):
    store = RatingStore(spark, tmp_path)
    store.create(
        make_input_df(
            spark,
            "games",
            [make_game(1, 1, 31, 2, 25), make_game(2, 1, "1e20", 3, "0.1")],
        )
    )
    store.results.merge(
        make_input_df(spark, "result_feed", [make_report(1, 0, {"game_id": 2}, "void")])
    )
    store.apply(
        make_input_df(
            spark, "result_feed", [make_report(2, 0, make_game(3, 2, 20, 1, 12))]
        )
    )
    assert_rows(
        store.ratings(), [(1, 2, 1, -1, -2 / 7), (2, 2, 1, 1, 2 / 7)], tolerance=0
    )


def test_single_report_prunes_unrelated_game_files(spark, model, tmp_path):
    games = make_input_df(
        spark, "games", [make_game(10 * i, 1, 3, 2, 1) for i in range(100)]
    )
    store = ResultStore(spark, tmp_path / "store")
    with configured(spark, {FILE_ROWS_SETTING: "10"}):
        store.create(games)
        error_stream = ForecastErrorStream(spark, tmp_path / "errors", model, games)
    assert len(list(tmp_path.glob("store/games/start/*/*.parquet"))) >= 10
    for merge_id, (game_id, is_stored) in enumerate([(570, True), (5000, False)], 1):
        feed = materialize(
            make_input_df(
                spark,
                "result_feed",
                [make_report(merge_id, 0, make_game(game_id, 1, 0, 2, 8))],
            )
        )
        store.merge(feed)
        retractions, new_game_reports = store.changes(merge_id).filter(
            "sign < 0"
        ), error_stream.of_new_games(feed)
        assert (retractions.count(), new_game_reports.count()) == (
            is_stored,
            not is_stored,
        )
        assert sum("/start/" in path for path in retractions.inputFiles()) == is_stored
        assert (
            sum("/rated_games/" in path for path in new_game_reports.inputFiles())
            == is_stored
        )


def test_report_ingest_stream_recovers_from_crash(spark, tmp_path):
    job = run_with_a_crash(
        lambda: ReportIngestStream(spark, tmp_path), MICRO_BATCHES, tmp_path / "inbox"
    )
    expected = [
        (1, 20, False),
        (2, 15, False),
        (3, None, False),
        (4, 15, False),
        (6, 8, False),
        (7, 0, True),
    ]
    assert_rows(
        job.result().select("report_id", "away_score", "is_late"),
        [*expected, (8, None, False)],
    )
    assert_rows(job.quarantine.read().select("report_id", "reason"), [(5, "bad_kind")])


def test_team_ratings_stream_recovers_from_crash(spark, tmp_path):
    batches = [
        SMALL_LEAGUE[:2],
        SMALL_LEAGUE[2:],
        [make_game(6, 4, "forfeit", None, 2), make_game(7, None, 1, None, 0)],
    ]
    job = run_with_a_crash(
        lambda: TeamRatingsStream(spark, tmp_path), batches, tmp_path / "inbox"
    )
    expected = [
        (1, 3, 2, 20 / 3, 2.5),
        (2, 3, 1, -2, -0.75),
        (3, 3, 1, -2 / 3, -0.25),
        (4, 2, 0, -7, -2),
    ]
    assert_rows(job.result(), expected)


def test_corrected_ratings_stream_recovers_from_crash(spark, tmp_path):
    games = make_input_df(spark, "games", SMALL_LEAGUE)
    job = run_with_a_crash(
        lambda: CorrectedRatingsStream(spark, tmp_path, games),
        MICRO_BATCHES,
        tmp_path / "inbox",
    )
    totals = [(1, 5, 3, 17), (2, 5, 2, 8), (3, 3, 0, -20), (4, 1, 0, -5)]
    assert_rows(
        job.result(),
        [
            (team, games, wins, net / games, net / (games + 5))
            for team, games, wins, net in totals
        ],
    )


def test_prediction_stream_recovers_from_crash(spark, model, tmp_path):
    batches = [SMALL_MATCHUPS[:2], SMALL_MATCHUPS[2:4], SMALL_MATCHUPS[4:]]
    job = run_with_a_crash(
        lambda: PredictionStream(spark, tmp_path, model), batches, tmp_path / "inbox"
    )
    margins = [6.83, -6.57, -1.88, -1.88, -3.22]
    assert_rows(
        job.result().select("GameID", "Team1_WinMargin"), enumerate(margins, 101)
    )


def test_forecast_error_stream_aggregates_late_reports_by_event_date(
    spark, model, tmp_path, as_if_large
):
    games = make_input_df(spark, "games", SMALL_LEAGUE)
    job = run_with_a_crash(
        lambda: ForecastErrorStream(spark, tmp_path, model, games),
        MICRO_BATCHES,
        tmp_path / "inbox",
    )
    errors = {
        date(2025, 3, 9): np.array([10 - 3.25, 7 + 0.75]),
        date(2025, 3, 11): np.array([-5 + 0.25, -5 + 4.5]),
    }
    expected = [
        (day, 2, e.mean(), abs(e).mean(), math.sqrt((e * e).mean()))
        for day, e in errors.items()
    ]
    assert_rows(job.result(), expected)


def test_ridge_refit_stream_recovers_from_crash(spark, model, tmp_path):
    games = make_input_df(spark, "games", SMALL_LEAGUE)
    assert_rows(
        RidgeRefitStream(spark, tmp_path, model, games).result(), [(0, None, None)]
    )
    job = run_with_a_crash(
        lambda: RidgeRefitStream(spark, tmp_path, model, games),
        MICRO_BATCHES,
        tmp_path / "inbox",
    )
    x = np.array([3.25, 0, -4.5, 0])
    y = np.array([10, -5, -5, 7])
    slope = (x - x.mean()) @ y / (len(x) * x.var() + 1)
    assert_rows(job.result(), [(4, slope, y.mean() - slope * x.mean())])
    assert job.history.batches() == [0, 1, 2]


def test_cli_freeze_and_stream(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", games=SMALL_LEAGUE)
    model_dir = str(tmp_path / "model")
    make_input_df(spark, "matchups", SMALL_MATCHUPS[:1]).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        main(["freeze", "--tables-dir", tables_dir, "--model-dir", model_dir], spark)
        == 0
    )
    dir_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--out-dir",
        str(tmp_path / "out"),
        "--model-dir",
        model_dir,
    ]
    assert main(["stream", "predictions", *dir_args], spark) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/predictions")),
        [(101, "Ash", "Birch", "Ash", 6.83, 6.83, 0)],
    )
