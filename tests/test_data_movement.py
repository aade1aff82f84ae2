"""Tests for what the jobs shuffle, persist and broadcast."""

from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from matchrank import ForecastOptions, forecast
from matchrank.operators import network, ratings, sides, team_strengths
from matchrank.operators.bayes import MarginScale
from matchrank.operators.forecast import ForecastVariants
from matchrank.operators.margin_model import margin_features
from matchrank.operators.ridge import fit_ratings
from matchrank.operators.validation import deduplicate_games
from matchrank.options import RatingSpec
from matchrank.plans import forecasts, promotion
from matchrank.scaling.block_graph import BlockGraph
from matchrank.scaling.scratch import materialize
from matchrank.sources.csv_files import import_tables
from matchrank.sources.incremental import UpsertTable
from matchrank.sources.outputs import PREDICTION_TYPES, RANKING_TYPES, RequestArchive
from matchrank.sources.tables import GAME_COLUMN_TYPES, create_small_df
from tests.compare import assert_rows
from tests.conftest import configured
from tests.made_up import (
    SMALL_MATCHUPS,
    SMALL_LEAGUE,
    BASE_TIMESTAMP,
    make_game,
    make_games_df,
    write_tables,
)


@pytest.fixture(scope="module")
def ring(spark):
    """Build a cyclic schedule: each of four teams beats the next by 3 points, once a month for three months."""
    side_exprs = (
        "id % 4 AS home_id",
        "10D AS home_score",
        "(id + 1) % 4 AS away_id",
        "7D AS away_score",
    )
    name_exprs = "string(id % 4) AS home_team", "string((id + 1) % 4) AS away_team"
    date_expr = "add_months(DATE '2023-11-01', int(id div 4)) AS played_on"
    return materialize(
        spark.range(0, 12, numPartitions=2).selectExpr(
            "id AS game_id", date_expr, *side_exprs, *name_exprs
        )
    )


@pytest.fixture
def joins(spark, monkeypatch):
    """Capture the joins in the optimized plan of every Parquet write and checkpoint during a test."""
    captured_joins = []
    df_class = type(spark.range(0))

    def spy_on(save, get_df):
        def record_and_save(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().optimizedPlan().toString()
            captured_joins.extend(line for line in plan.splitlines() if "Join" in line)
            return save(self, *args, **kwargs)

        return record_and_save

    monkeypatch.setattr(
        df_class, "checkpoint", spy_on(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        spy_on(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return captured_joins


@pytest.fixture
def stored_columns(monkeypatch):
    """Capture the column names of every Parquet table written during a test."""
    columns, save = set(), DataFrameWriter.parquet

    def record_and_save(writer, *args, **kwargs):
        columns.update(writer._df.columns)
        return save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_save)
    return columns


@pytest.fixture
def one_linear_request(spark, tmp_path):
    requests = [{"run_id": 7, "requested_at": BASE_TIMESTAMP, "model_type": "linear"}]
    return write_tables(
        tmp_path / "tables",
        games=SMALL_LEAGUE,
        matchups=SMALL_MATCHUPS[:1],
        run_requests=requests,
    )


def has_opponent_join(joins):
    return any("opponent_id" in join for join in joins)


def collect_shuffle_stats(df):
    """Execute ``df`` and return the column names and number of records written for each shuffle."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    stats = []
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return stats


def test_block_graph_step_cleans_up_shuffle_files_and_survives_cache_loss(spark):
    edges = spark.range(0, 20, numPartitions=2).selectExpr(
        "id AS team_id", "nullif(id + 1, 20) AS opponent_id"
    )
    teams = spark.range(0, 21, numPartitions=2).selectExpr(
        "id AS team_id", "double(id) AS value"
    )
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    cached_before = set(jsc.getPersistentRDDs())

    def get_shuffle_files():
        blocks = (
            spark_env.blockManager()
            .diskBlockManager()
            .getAllBlocks()
            .mkString(" ")
            .split()
        )
        return {block for block in blocks if block.startswith("shuffle")}

    with BlockGraph(edges, teams) as graph:
        files_before = get_shuffle_files()
        graph.step(
            lambda block: {"value": block["value"]},
            lambda cell: [("value", cell.other("value"))],
            lambda _block, sums: {"value": sums["value"]},
        )
        assert get_shuffle_files() <= files_before
        for rdd_id in set(jsc.getPersistentRDDs()) - cached_before:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert_rows(
            graph.table("value DOUBLE"),
            [(team, team + 1 if team < 19 else 0) for team in range(21)],
        )
    assert set(jsc.getPersistentRDDs()) <= cached_before


def test_least_squares_ratings_avoid_per_iteration_joins(ring, joins):
    ratings_df = team_strengths.least_squares_ratings(
        ring.withColumn("home_score", expr("if(home_id = 0, 14D, 10D)"))
    )
    expected = np.linalg.solve(
        [[11, -3, 0, -3], [-3, 11, -3, 0], [0, -3, 11, -3], [-3, 0, -3, 11]],
        [12, -12, 0, 0],
    )
    assert_rows(
        ratings_df,
        [(team, 6, rating, 4) for team, rating in enumerate(expected)],
        tolerance=1e-6,
    )
    assert not has_opponent_join(joins)


@pytest.mark.parametrize(("bitmap_words", "most_shuffled"), [(2**19, 4), (1, 100)])
def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(
    spark, monkeypatch, bitmap_words, most_shuffled
):
    monkeypatch.setattr(
        "matchrank.scaling.joins._BITMAP_WORDS", bitmap_words, raising=False
    )
    column_exprs = [
        f"CAST(int(id = 1001) AS {sql_type}) AS {name}"
        for name, sql_type in GAME_COLUMN_TYPES.items()
    ]
    games = deduplicate_games(
        spark.range(0, 1002, numPartitions=2).selectExpr(
            "nullif(id % 1000, 0) AS game_id", *column_exprs
        )
    )
    expected = [
        (None, 2, False),
        (1, 2, True),
        *[(game_id, 1, False) for game_id in range(2, 1000)],
    ]
    assert_rows(games.select("game_id", "copies", "is_conflict"), expected)
    assert (
        sum(
            count for columns, count in collect_shuffle_stats(games) if len(columns) > 2
        )
        <= most_shuffled
    )


def test_paired_comparison_newton_steps_avoid_joins(ring, joins):
    ratings_df = team_strengths.paired_comparison_ratings(ring.filter("game_id = 0"))
    # The winner's skill s solves s = 1 / (1 + exp(2 s)).
    assert_rows(
        ratings_df,
        [(0, 1, 0, np.exp(0.337416)), (1, 0, 1, np.exp(-0.337416))],
        tolerance=1e-3,
    )
    assert not joins


def test_win_graph_ratings_avoid_joins(ring, joins):
    assert_rows(
        network.win_graph_ratings(ring.filter("game_id = 0"), passes=1),
        [(0, 0, 0.7125), (1, 1, 0.2875)],
    )
    assert not joins


def test_converged_ratings_avoid_per_iteration_joins(ring, joins):
    ratings_df = ratings.converged_ratings(
        ring.filter("game_id = 0"), RatingSpec(0, 0.001, 1)
    )
    assert_rows(ratings_df, [(0, 3, 2.997, 3 / 1.001), (1, -3, -2.997, -3 / 1.001)])
    assert not joins


@pytest.fixture
def in_blocks(spark):
    with configured(spark, {"spark.matchrank.blockGraphBytes": "0"}):
        yield


def test_ratings_on_large_schedule_avoid_per_iteration_joins(spark, in_blocks, joins):
    games = make_games_df(
        spark, [make_game(1, 1, 10, 2, 4), make_game(2, 1, 8, None, 2)]
    )
    specs = {
        "bare": RatingSpec(0, 0.5, 1),
        "twice": RatingSpec(1, 0.5, 2),
        "settling": RatingSpec(1, 1e-20, 10**9),
    }
    ratings_df = ratings.rate_teams(games, specs).select("team_id", *specs)
    assert_rows(ratings_df, [(1, 3, 3.75, 4), (2, -3, -1.375, -3), (None, None, 0, 0)])
    assert not has_opponent_join(joins)


def test_forecast_by_name_builds_schedule_with_numeric_keys(spark, monkeypatch):
    schedules = []
    build_schedule = ratings.schedule_graph
    monkeypatch.setattr(
        ratings,
        "schedule_graph",
        lambda *args: schedules.append(build_schedule(*args)) or schedules[-1],
    )
    schema = "home_team STRING, home_score DOUBLE, away_team STRING, away_score DOUBLE"
    games = create_small_df(
        spark, [("Ash", 10.0, "Birch", 4.0), ("Ash", 8.0, " ", 2.0)], schema
    )
    matchups = create_small_df(spark, [("Ash", "Birch")], "team1 STRING, team2 STRING")
    result = forecast(
        games, matchups, ForecastOptions("linear", "rating_sos", 1, 0.5, 1)
    )
    assert_rows(
        result.team_stats.select("team_id", "rating_sos"), [("Ash", 2.5), ("Birch", -1)]
    )
    assert (result.game_count, result.fit.games_used, result.games.columns) == (
        2,
        2,
        games.columns,
    )
    assert [dict(schedule.dtypes)["opponent_id"] for schedule in schedules] == [
        "bigint"
    ]


def test_hash_collision_falls_back_to_name_keys(spark, ring, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    games = sides.without_team_ids(ring)
    teams = create_small_df(spark, [(name,) for name in "0123"], "team_id STRING")
    assert sides.with_hashed_name_keys(games, teams) == (games, teams)


def test_forecast_variants_on_large_schedule_avoid_per_iteration_joins(
    ring, in_blocks, joins
):
    options = [
        ForecastOptions("baseline", "rating_sos", 0, weight, 1)
        for weight in (0.25, 0.5)
    ]
    variants = ForecastVariants(ring.filter("home_id = 0"), options)
    ratings_df = variants.team_stats.select(
        "team", *map(variants.rating_column, options)
    )
    assert_rows(ratings_df, [("0", 2.25, 1.5), ("1", -2.25, -1.5)])
    assert not has_opponent_join(joins)


def test_games_are_not_shuffled_with_features_of_both_teams(ring, as_if_large):
    shuffled_columns = [
        columns
        for columns, _ in collect_shuffle_stats(
            margin_features(ring, MarginScale(0.0, 10.0))
        )
    ]
    assert (
        sum(
            any("long_form" in name for name in columns)
            for columns in shuffled_columns
            if "game_id" in columns
        )
        == 1
    )


def test_upsert_table_read_shuffles_only_potentially_updated_rows(
    spark, tmp_path, as_if_large
):
    table = UpsertTable(spark, tmp_path, "id BIGINT, text STRING", "id")
    table.create(spark.range(500).selectExpr("id", "'old' AS text"))
    table.upsert(spark.range(498, 502).selectExpr("id", "'new' AS text"), 1)
    assert_rows(
        table.read(), [(key, "old" if key < 498 else "new") for key in range(502)]
    )
    assert (
        sum(
            count
            for columns, count in collect_shuffle_stats(table.read())
            if "text" in columns
        )
        == 2
    )


def test_schedule_graph_has_one_row_per_team_pair(spark):
    pairs = [(1, 2), (2, 1), (1, 1), (None, 1), (3, None), (None, None)]
    games = make_games_df(
        spark,
        [
            make_game(game_id, home, 3, away, 1)
            for game_id, (home, away) in enumerate(pairs)
        ],
    )
    edges = ratings.schedule_graph(games)
    assert_rows(edges, [(1, 2, 2, 0), (1, 1, 1, 1), (3, 3, 0, 1)])
    assert_rows(
        ratings.to_bidirectional_edges(edges),
        [(1, 2, 2, 0), (2, 1, 2, 0), (1, 1, 2, 1), (3, 3, 0, 1)],
    )


@pytest.mark.parametrize(
    "home_score", ["nullif(id % 7, 0) + 1e6", "0.1D", "double(NULL)"]
)
def test_fit_on_large_team_table_avoids_joins_and_matches_default_fit(
    spark, monkeypatch, home_score
):
    id_exprs = (
        "if(id < 60, nullif(id % 6, 0), 1) AS home_id",
        "int(if(id < 60, id % 5, 2)) AS away_id",
    )
    games = spark.range(0, 100, numPartitions=2).selectExpr(
        *id_exprs, f"{home_score} AS home_score", "0D AS away_score"
    )
    rows = [
        (None, 0.5, None),
        (1, 2.0, 1.0),
        (2, -1.0, None),
        (3, 4.0, -3.0),
        (4, 0.0, 7.0),
    ]
    teams = create_small_df(spark, rows, "team_id BIGINT, plain DOUBLE, patchy DOUBLE")
    rating_cols = ["plain", "patchy"]
    expected_fits = fit_ratings(games, teams, rating_cols)
    monkeypatch.setattr(
        type(games), "join", lambda *_: pytest.fail("the games were joined")
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.matchrank.hotKeyRows": "8",
        },
    ):
        fits = fit_ratings(games, teams, rating_cols)
    for rating_col in rating_cols:
        for actual, expected in zip(
            astuple(fits[rating_col]), astuple(expected_fits[rating_col]), strict=True
        ):
            assert actual == (
                None
                if expected is None
                else pytest.approx(expected, rel=1e-9, abs=1e-9)
            )


def test_run_promotion_does_not_copy_stored_games(
    spark, one_linear_request, stored_columns
):
    assert_rows(
        promotion.promote_best_run(spark, one_linear_request).select(
            "run_id", "GameID"
        ),
        [(7, 101)],
    )
    assert "Rating" in stored_columns and "home_team" not in stored_columns


def test_imported_tables_use_zstd_compression(spark, tmp_path):
    (tmp_path / "Train.csv").write_text(
        "HomeTeam,AwayTeam,HomePts,AwayPts\nAsh,Birch,21,10\n"
    )
    import_tables(spark, tmp_path, tmp_path / "tables")
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("tables/games.parquet/part-*")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_requested_runs_do_not_copy_stored_games(
    spark, one_linear_request, stored_columns
):
    assert_rows(
        forecasts.forecast_requested_runs(spark, one_linear_request).select(
            "run_id", "GameID"
        ),
        [(7, 101)],
    )
    assert "Rating" in stored_columns and "home_team" not in stored_columns


def test_request_archive_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    save = DataFrameWriter.csv

    def record_and_save(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", record_and_save)
    column_exprs = [
        f"CAST(id AS {sql_type}) AS {name}"
        for name, sql_type in (PREDICTION_TYPES | RANKING_TYPES).items()
    ]
    df = spark.range(0, 6, numPartitions=1).selectExpr(
        "id % 2 AS run_id", "'20250520_080000' AS run_stamp", *column_exprs
    )
    archive = RequestArchive(spark, tmp_path)
    archive.write(df, df)
    assert (
        writer_limits[0] > forecasts._REQUESTS_PER_GROUP
        and spark.conf.get(config_key) == "0"
    )
    assert_rows(
        archive.predictions(df.limit(2)).select("run_id", "GameID"),
        [(n % 2, n) for n in range(6)],
    )
    assert_rows(
        archive.rankings(1, "20250520_080000"), [(n, str(n), n) for n in (1, 3, 5)]
    )
