"""Model selection: evaluate the requested options on holdout games and publish the best run."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchrank.filesystem import join_path
from matchrank.functions.numbers import comparable
from matchrank.functions.parsing import finite_or_null
from matchrank.operators.evaluation import TEST_FROM, score_variants
from matchrank.operators.forecast import forecast
from matchrank.operators.requests import options_from_request
from matchrank.plans.forecasts import (
    publish,
    report_requests,
    batch_valid_requests,
    validate_run_options,
)
from matchrank.plans.inputs import materialize_clean_games
from matchrank.scaling.scratch import scratch_scope
from matchrank.sources.outputs import PREDICTION_TYPES, RunArchive
from matchrank.sources.tables import (
    load_games,
    load_matchups,
    resolve_output_dir,
    create_small_df,
    store,
)
from matchrank.streaming import FrozenModel

logger = logging.getLogger(__name__)

_SCORES_SCHEMA = "run_id BIGINT, mae DOUBLE, rmse DOUBLE, winner_accuracy DOUBLE"
_BEST_RUN_COLUMN_TYPES = {
    "run_id": "BIGINT",
    "candidates": "BIGINT",
    "holdout_mae": "DOUBLE",
    "holdout_accuracy": "DOUBLE",
}


def promote_best_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Evaluate each valid request on games from ``test_from`` onward, then rerun the best on all games and publish it.

    The best run has the lowest mean absolute error, with ties broken by lowest id. Writes the request statuses
    (``requests``), holdout scores (``candidates``), run archive, and ratings and any fitted model (``model/<stamp>``)
    to ``out_dir``. Returns the published predictions with the best run's metadata, or no rows if no request is valid.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    requests = report_requests(validate_run_options(spark, tables_dir), out_dir)
    archive = RunArchive(spark, out_dir)
    column_types = PREDICTION_TYPES | {"GameID": "BIGINT"} | _BEST_RUN_COLUMN_TYPES
    with scratch_scope(spark):
        scores = _holdout_scores(
            materialize_clean_games(spark, tables_dir), requests, test_from
        )
        candidates = store(
            requests.filter("status = 'ok'").join(scores, "run_id"),
            join_path(out_dir, "candidates"),
        )
        best = candidates.orderBy(
            comparable(finite_or_null(col("mae"))).asc_nulls_last(), "run_id"
        ).first()
        if best is None:
            logger.warning("No request is acceptable, so nothing is published")
            return create_small_df(
                spark,
                [],
                ", ".join(
                    f"{name} {sql_type}" for name, sql_type in column_types.items()
                ),
            )
        games = load_games(spark, tables_dir)
        matchups = load_matchups(spark, tables_dir)
        result = forecast(games, matchups, options_from_request(best), is_stored=True)
        FrozenModel(
            spark, join_path(out_dir, "model", publish(result, archive).stamp)
        ).store_forecast(result)
    metadata = zip(
        _BEST_RUN_COLUMN_TYPES,
        (best.run_id, candidates.count(), best.mae, best.winner_accuracy),
        strict=True,
    )
    predictions = archive.predictions(id_type="BIGINT")
    return predictions.withColumns(
        {name: lit(value).cast(column_types[name]) for name, value in metadata}
    )


def _holdout_scores(
    games: DataFrame, requests: DataFrame, test_from: date
) -> DataFrame:
    scores = {}
    for batch in batch_valid_requests(requests):
        for row in score_variants(
            games, [options_from_request(request) for request in batch], test_from
        ).collect():
            scores[batch[row.variant].run_id] = row.mae, row.rmse, row.winner_accuracy
    return create_small_df(
        games.sparkSession,
        [(run_id, *metrics) for run_id, metrics in scores.items()],
        _SCORES_SCHEMA,
    )
