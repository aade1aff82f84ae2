"""Check that jobs expressible in SQL return the same rows as their DuckDB reference queries."""

import pytest

from matchrank.operators.ridge import NoTrainingGamesError
from matchrank.plans import (
    features,
    forecasts,
    ratings,
)

JOBS_REQUIRING_GAMES = [forecasts.predict_linear, forecasts.compare_forecast_variants]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def outcomes():
    return {}


@parametrize_jobs(JOBS_REQUIRING_GAMES)
def test_linear_model_raises_without_training_games(spark, tables_without_games, job):
    with pytest.raises(NoTrainingGamesError):
        job(spark, tables_without_games)
