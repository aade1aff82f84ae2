"""Game results and team ratings, updated incrementally from reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from matchrank.filesystem import PathLike, join_path
from matchrank.operators.ratings import rate_totals
from matchrank.operators.reports import (
    QUARANTINE_SCHEMA,
    latest_reports,
    invalid_reports,
)
from matchrank.operators.sides import game_sides
from matchrank.operators.teams import TOTALS, sum_totals
from matchrank.operators.validation import deduplicate_games, with_scores
from matchrank.options import ALPHA
from matchrank.scaling.concurrency import run_concurrently
from matchrank.scaling.joins import lookup, materialize_if_large
from matchrank.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from matchrank.sources.incremental import AppendTable, UpsertTable
from matchrank.sources.tables import GAME_COLUMNS, GAME_COLUMNS_SCHEMA, SCHEMAS

LIVE_TEAM_SCHEMA = "team_id BIGINT, games_played BIGINT, wins BIGINT, avg_margin DOUBLE, rating_shrunk DOUBLE"

_STORED_TEAM_SCHEMA = f"{LIVE_TEAM_SCHEMA}, points_for DOUBLE, points_against DOUBLE"
_STORED_GAME_SCHEMA = f"game_id BIGINT, {GAME_COLUMNS_SCHEMA}, report_id BIGINT, reported_at TIMESTAMP, is_void BOOLEAN"

# Moderately sized multiples of 1/1024 add and subtract exactly. Retracting any other score (e.g. a mistyped
# 1e20) would leave a floating-point error, so the totals of that game's teams are recomputed from scratch.
_IS_INEXACT = " OR ".join(
    f"abs({name}) > 1e6 OR {name} * 1024 % 1 != 0"
    for name in ("points_for", "points_against")
)


class ResultStore:
    """Store the latest state of each game, preserving its raw column values.

    The most recently sent report wins, regardless of arrival order. Cancelled games are kept as
    tombstones so that a late-arriving older result cannot restore them. Merges are therefore
    order-independent and idempotent. Each merge writes only the games it changes.
    """

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._spark = spark
        self._games = UpsertTable(
            spark, join_path(path, "games"), _STORED_GAME_SCHEMA, "game_id"
        )
        self.conflicts = AppendTable(
            spark,
            join_path(path, "quarantine", "games"),
            f"{SCHEMAS['games']}, reason STRING",
        )
        self.unusable = UpsertTable(
            spark,
            join_path(path, "quarantine", "reports"),
            QUARANTINE_SCHEMA,
            "report_id",
        )

    def create(self, results: DataFrame) -> None:
        """Initialise the store from deduplicated ``results`` if it does not already exist.

        Games with conflicting rows are marked as cancelled, and their rows are quarantined.
        """
        report_defaults = [
            "bigint(NULL) AS report_id",
            "timestamp(NULL) AS reported_at",
            "is_conflict AS is_void",
        ]
        self._games.create(deduplicate_games(results).selectExpr("*", *report_defaults))
        if not self.conflicts.batches():
            conflicts = (
                self._games.read(as_of=0)
                .filter("is_void")
                .selectExpr("game_id", "'conflict' AS reason")
            )
            with scratch_scope(self._spark):
                self.conflicts.write(
                    lookup(
                        results,
                        materialize_if_large(conflicts),
                        ["game_id"],
                        how="inner",
                    ),
                    0,
                )

    def merge(self, feed: DataFrame) -> None:
        """Upsert valid reports from ``feed`` that are newer than the stored state, and quarantine invalid ones."""
        last_merge_id = self.last_merge()
        if last_merge_id is None:
            raise RuntimeError("create the result store before merging reports into it")
        with scratch_scope(self._spark):
            reports, _ = run_concurrently(
                self._spark,
                lambda: materialize(latest_reports(feed)),
                lambda: self.unusable.upsert(
                    invalid_reports(feed).distinct(), last_merge_id + 1
                ),
            )
            reported_games = self._games.changed_rows(as_of=last_merge_id, only=reports)
            stored_versions = reported_games.selectExpr(
                "game_id", "struct(reported_at, report_id) AS stored"
            )
            is_newer = "stored IS NULL OR struct(reported_at, report_id) > stored"
            self._games.upsert(
                reports.join(stored_versions, "game_id", "left").filter(is_newer),
                last_merge_id + 1,
            )

    def last_merge(self) -> int | None:
        """Return the number of merges so far, or None before :meth:`create` is called."""
        return self._games.last_batch()

    def games(self, as_of: int | None = None) -> DataFrame:
        """Return non-cancelled games with their latest ``report_id``, if any, optionally as of merge ``as_of``."""
        return (
            self._games.read(as_of)
            .filter("NOT is_void")
            .select("game_id", *GAME_COLUMNS, "report_id")
        )

    def changes(self, merge_id: int) -> DataFrame:
        """Return the changelog of one merge: retracted games have ``sign`` -1 and inserted games have ``sign`` 1."""
        new_rows = self._games.changes(merge_id)
        old_rows = self._games.read(as_of=merge_id - 1, only=new_rows)
        return (
            old_rows.withColumn("sign", lit(-1))
            .unionByName(new_rows.withColumn("sign", lit(1)))
            .filter("NOT is_void")
        )


class RatingStore:
    """Keep team ratings in sync with a :class:`ResultStore`, upserting only the teams affected by each merge."""

    def __init__(
        self, spark: SparkSession, path: PathLike, alpha: float = ALPHA
    ) -> None:
        self._spark = spark
        self._alpha = alpha
        self._teams = UpsertTable(
            spark,
            join_path(path, "teams"),
            _STORED_TEAM_SCHEMA,
            "team_id",
            keep="games_played > 0",
        )
        self.results = ResultStore(spark, path)

    def create(self, results: DataFrame) -> None:
        """Initialise the store from ``results`` if it does not already exist."""
        self.results.create(results)
        totals = (
            self._sides(self.results.games(as_of=0))
            .groupBy("team_id")
            .agg(*sum_totals())
        )
        self._teams.create(rate_totals(totals, self._alpha))

    def apply(self, feed: DataFrame) -> None:
        """Merge ``feed``, then apply all pending merges to the team table, including any from an interrupted run."""
        self.results.merge(feed)
        for merge_id in range(
            self._teams.last_batch() + 1, self.results.last_merge() + 1
        ):
            with scratch_scope(self._spark):
                self._teams.upsert(
                    rate_totals(self._totals_after(merge_id), self._alpha), merge_id
                )

    def ratings(self, as_of: int | None = None) -> DataFrame:
        """Return the record and shrunk rating of each team that has games, optionally as of merge ``as_of``."""
        return self._teams.read(as_of).drop("points_for", "points_against")

    def _totals_after(self, merge_id: int) -> DataFrame:
        """Compute updated totals for the teams affected by ``merge_id``. Teams with no games left get zeros."""
        deltas, metrics = materialize_with_metrics(
            self._sides(self.results.changes(merge_id), "sign")
            .groupBy("team_id")
            .agg(
                *sum_totals(times="sign"),
                expr(f"count_if(sign < 0 AND ({_IS_INEXACT})) > 0 AS needs_recount"),
            ),
            recounts="count_if(needs_recount)",
        )
        exact_deltas = deltas.filter("NOT needs_recount").drop("needs_recount")
        partial_totals = (
            self._teams.read(as_of=merge_id - 1, only=exact_deltas)
            .select(*exact_deltas.columns)
            .union(exact_deltas)
        )
        if metrics["recounts"]:
            teams_to_recompute = deltas.filter("needs_recount").select("team_id")
            sides = lookup(
                self._sides(self.results.games(merge_id)),
                teams_to_recompute,
                ["team_id"],
                how="inner",
            )
            recomputed = sides.groupBy("team_id").agg(*sum_totals())
            partial_totals = partial_totals.unionByName(recomputed).unionByName(
                teams_to_recompute.withColumns(dict.fromkeys(TOTALS, lit(0)))
            )
        return partial_totals.groupBy("team_id").agg(
            *[F.sum(name).alias(name) for name in TOTALS]
        )

    @staticmethod
    def _sides(games: DataFrame, *keep_cols: str) -> DataFrame:
        return game_sides(with_scores(games), keep_cols).filter("team_id IS NOT NULL")
