"""Jobs that incrementally update stored results and rankings from batches of feed reports."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from matchrank.filesystem import join_path
from matchrank.operators.ranking import add_rank
from matchrank.operators.result_store import RatingStore, ResultStore
from matchrank.scaling.concurrency import run_concurrently
from matchrank.sources.tables import resolve_output_dir, read_table, store


def merge_result_feed(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new games, corrections and cancellations into the result store and return the merged games.

    The feed is split into ``batches`` by arrival time, so an interruption loses at most one batch of work.
    """
    result_store = ResultStore(spark, resolve_output_dir(spark, out_dir))
    result_store.create(read_table(spark, tables_dir, "games"))
    for batch in _batch_by_arrival(
        read_table(spark, tables_dir, "result_feed"), batches
    ):
        result_store.merge(batch)
    return result_store.games()


def refresh_rankings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the rating store, write the new rankings and return each team's before/after comparison.

    The "before" state comes from the games table, so reapplying the same reports is idempotent.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    rating_store = RatingStore(spark, out_dir)
    rating_store.create(read_table(spark, tables_dir, "games"))
    rating_store.apply(read_table(spark, tables_dir, "result_feed"))
    before, after = run_concurrently(
        spark,
        lambda: add_rank(rating_store.ratings(as_of=0), "rating_shrunk", "rank"),
        lambda: store(
            add_rank(rating_store.ratings(), "rating_shrunk", "rank"),
            join_path(out_dir, "rankings"),
        ),
    )
    comparison = _with_state_suffix(before, "before").join(
        _with_state_suffix(after, "after"), "team_id", "full"
    )
    return comparison.fillna(0, ["games_before", "games_after"])


def _batch_by_arrival(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield batches of the feed covering equal ``received_at`` intervals, in chronological order."""
    min_ts, max_ts = feed.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    if min_ts is None:
        return
    interval_micros = (max_ts - min_ts) // num_batches + 1
    for start in range(min_ts, max_ts + 1, interval_micros):
        bounds = (
            timestamp_micros(lit(micros))
            for micros in (start, start + interval_micros - 1)
        )
        yield feed.filter(col("received_at").between(*bounds))


def _with_state_suffix(rankings: DataFrame, state: str) -> DataFrame:
    return rankings.selectExpr(
        "team_id",
        f"games_played AS games_{state}",
        f"rating_shrunk AS rating_{state}",
        f"rank AS rank_{state}",
    )
