"""Team ratings, rankings and match forecasts on Apache Spark."""

from matchrank.operators.forecast import Forecast, forecast
from matchrank.operators.ranking import rank_teams
from matchrank.operators.ratings import team_ratings
from matchrank.options import ForecastOptions, RatingSpec
from matchrank.plans.forecasts import RunSummary, run_forecast
from matchrank.session import build_session
from matchrank.sources.conform import conform_games, conform_matchups
from matchrank.sources.csv_files import read_games, read_matchups
from matchrank.sources.outputs import RunArchive

__all__ = [
    "Forecast",
    "ForecastOptions",
    "RatingSpec",
    "RunArchive",
    "RunSummary",
    "build_session",
    "conform_games",
    "conform_matchups",
    "forecast",
    "read_games",
    "read_matchups",
    "run_forecast",
    "team_ratings",
]
