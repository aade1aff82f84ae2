"""Streaming jobs that update team ratings as results arrive."""

from pyspark.sql import DataFrame, SparkSession

from matchrank.filesystem import PathLike, join_path
from matchrank.operators.ratings import rate_totals
from matchrank.operators.result_store import LIVE_TEAM_SCHEMA, RatingStore
from matchrank.operators.teams import team_totals
from matchrank.operators.validation import with_scores
from matchrank.options import ALPHA
from matchrank.sources.incremental import UpsertTable
from matchrank.streaming.job import StreamJob


class TeamRatingsStream(StreamJob):
    """Update each team's record and shrinkage-adjusted rating as result files arrive.

    The state holds four sums per team, and each batch upserts only the teams that played in it.
    """

    table = "games"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, out_dir: PathLike, alpha: float = ALPHA
    ) -> None:
        super().__init__(spark, out_dir)
        self._teams = UpsertTable(
            spark, join_path(out_dir, "teams"), LIVE_TEAM_SCHEMA, "team_id"
        )
        self._alpha = alpha

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return rate_totals(
            team_totals(with_scores(stream_df)).filter("team_id IS NOT NULL"),
            self._alpha,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._teams.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._teams.read()


class CorrectedRatingsStream(StreamJob):
    """Update ratings from the result feed, retracting a game's contribution when it is corrected or cancelled.

    A report may revise any historical game, so the state lives in a :class:`RatingStore` initialized from
    ``results``, rather than in a Spark state store that would have to hold the full history.
    """

    table = "result_feed"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: PathLike,
        results: DataFrame,
        alpha: float = ALPHA,
    ) -> None:
        super().__init__(spark, out_dir)
        self._store = RatingStore(spark, out_dir, alpha)
        self._store.create(results)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.apply(batch_df)

    def result(self) -> DataFrame:
        return self._store.ratings()
