"""Tests for scratch tables, skew handling in joins and distributed row numbering."""

import statistics
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, spark_partition_id

from matchrank.operators.pregame import recent_form
from matchrank.operators.validation import clean_games
from matchrank.plans import features, features_sql, ratings, ratings_sql
from matchrank.plans.inputs import materialize_clean_games
from matchrank.scaling.concurrency import run_concurrently
from matchrank.scaling.graph import Graph
from matchrank.scaling.joins import HOT_KEY_SETTING, join_many_to_many, lookup
from matchrank.scaling.ordering import exact_median, number_rows, top_rows
from matchrank.scaling.scratch import (
    materialize,
    materialize_all,
    save_step,
    scratch_folder,
    scratch_scope,
)
from matchrank.sources.tables import read_table, create_small_df
from tests.compare import assert_matches_sql, assert_rows
from tests.conftest import configured


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dirs = [
            get_table_dir(df) for df in materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert get_table_dir(outer_df).parent == Path(
        urlparse(spark.sparkContext.getCheckpointDir()).path
    )
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_save_step_uses_reliable_checkpoints_and_bounds_size_estimates(spark):
    state = spark.range(4)
    for step in range(10):
        state, totals = save_step(state.join(state, "id"), step, total="sum(id)")
    assert totals == {"total": 6}
    assert "ReliableCheckpointRDD" in state.rdd.toDebugString().decode()
    assert state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**20


def test_iterations_recover_from_lost_cached_blocks_and_shuffle_files(
    spark, tables, as_if_large, monkeypatch
):
    jsc, evicted_rdd_ids = spark.sparkContext._jsc, []

    def save_step_with_executor_loss(state, step, **totals):
        result = save_step(state, step, **totals)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return result

    monkeypatch.setattr(
        "matchrank.operators.ratings.save_step", save_step_with_executor_loss
    )
    assert_matches_sql(
        ratings.sos_rating(spark, tables), ratings_sql.SOS_RATING, tables
    )
    assert evicted_rdd_ids and not jsc.getPersistentRDDs()


def test_run_concurrently_propagates_job_group_and_exceptions(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_lookup_broadcasts_only_within_threshold(spark):
    df = spark.range(10**6)
    lookup_df = materialize(spark.range(1000).withColumn("value", lit(1)))
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, lookup_df, ["id"]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_physical_plan(lookup(df, lookup_df, ["id"]))


@pytest.mark.parametrize(("hot_key", "hot_row"), [("7", (7, 7)), ("NULL", (None, 1))])
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large, hot_key, hot_row
):
    skewed_df = spark.range(0, 3000, numPartitions=16).selectExpr(
        f"int(if(id % 4 = 0, id, {hot_key})) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("nullif(id, 1) AS key", "id AS value")
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = lookup(skewed_df, lookup_df, ["key"])
        assert largest_partition_share(joined) < 0.3
        assert_rows(
            joined, [(key, key) for key in range(0, 3000, 4)] + [hot_row] * 2250
        )


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10m", 0), ("-1", 3)])
def test_graph_gather_does_not_reshuffle_edges(spark, broadcast_limit, shuffles):
    edges = materialize(
        spark.range(1, 50).selectExpr(
            "id AS team_id", "0L AS opponent_id", "2 AS weight"
        )
    )
    teams = materialize(spark.range(50).selectExpr("id AS team_id", "id + 7 AS value"))
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit, HOT_KEY_SETTING: "8"},
    ):
        with Graph(edges, teams) as graph:
            for _ in range(2):
                aggregated = graph.gather(teams, ["value"], {"total": "weight * value"})
                plan = get_physical_plan(aggregated)
                assert_rows(
                    aggregated,
                    [(team, team + 7, 14 if team else 0) for team in range(50)],
                )
    assert plan.count("ENSURE_REQUIREMENTS") == shuffles


def test_many_to_many_join_with_hot_keys_on_both_sides(spark, as_if_large):
    left = spark.range(0, 90, numPartitions=5).selectExpr(
        "if(id < 60, id % 2, id) AS key", "id AS a"
    )
    right = spark.range(0, 90, numPartitions=3).selectExpr(
        "if(id < 40, id % 2 * 70, id - 39) AS key", "id AS b"
    )
    assert_rows(
        join_many_to_many(left, right, ["key"]), left.join(right, "key").collect()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.integers(-3, 3)), max_size=40
    )
)
def test_row_numbers_and_top_n_match_sort_order(spark, pairs):
    rows = [(group, value, position) for position, (group, value) in enumerate(pairs)]
    expected = [
        (*row, sum(other[0] == row[0] and other[1:] <= row[1:] for other in rows))
        for row in rows
    ]
    df = create_small_df(spark, rows, "team INT, value INT, position INT")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(number_rows(df, "place", ["value", "position"], ["team"]), expected)
        assert_rows(
            top_rows(df, 3, "place", ["value", "position"], ["team"]),
            [r for r in expected if r[-1] <= 3],
        )


def test_number_rows_avoids_single_partition(spark, as_if_large):
    numbered = number_rows(spark.range(4000), "place", [desc("id")])
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert largest_partition_share(numbered) < 0.5
    assert numbered.filter("place != 4000 - id").isEmpty()


@pytest.mark.parametrize("chunk_size", [5, 7])
def test_recent_form_and_streaks_span_chunk_boundaries(spark, tables, chunk_size):
    form = recent_form(materialize_clean_games(spark, tables), chunk_size=chunk_size)
    assert_matches_sql(form, features_sql.RECENT_FORM, tables)


def test_team_totals_use_column_pruning_and_partial_aggregation_with_one_scan_and_shuffle(
    spark, tables
):
    plan = get_physical_plan(ratings.shrunk_rating(spark, tables))
    assert (
        "struct<home_id:bigint,home_pts:string,away_id:bigint,away_pts:string>" in plan
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_sum" in plan and "Python" not in plan


def test_filtering_clean_games_does_not_repeat_parsing(spark, tables):
    games = clean_games(read_table(spark, tables, "games"))
    assert get_physical_plan(games.filter("home_score > away_score")).count(
        "RLIKE"
    ) == get_physical_plan(games).count("RLIKE")
    assert "remarks" not in get_physical_plan(games)


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [1.0, 9.0],
        [3.0] * 40 + [*map(float, range(61))],
        [*map(float, range(50))],
    ],
)
def test_exact_median_across_partitions(spark, as_if_large, values):
    df = create_small_df(spark, [(value,) for value in [*values, None]], "score DOUBLE")
    assert exact_median(df, "score") == statistics.median(values)
