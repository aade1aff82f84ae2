"""Structured Streaming jobs that keep reports, ratings, predictions and models up to date."""

from matchrank.streaming.job import StreamJob
from matchrank.streaming.models import (
    ForecastErrorStream,
    FrozenModel,
    PredictionStream,
    RidgeRefitStream,
)
from matchrank.streaming.ratings import CorrectedRatingsStream, TeamRatingsStream
from matchrank.streaming.reports import ReportIngestStream

__all__ = [
    "CorrectedRatingsStream",
    "ForecastErrorStream",
    "FrozenModel",
    "PredictionStream",
    "ReportIngestStream",
    "RidgeRefitStream",
    "StreamJob",
    "TeamRatingsStream",
]
