"""Forecast options, with defaults and validation."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Supported values; the first of each is the default.
MODEL_TYPES = ("baseline", "linear")
RATING_COLUMNS = ("rating_shrunk", "rating_sos")

# Defaults for shrinkage, strength-of-schedule (SOS) weight, SOS iterations and the ridge penalty.
ALPHA = 5.0
SOS_WEIGHT = 0.3
SOS_ITERS = 5
RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class RatingSpec:
    """Parameters for a team rating: mean margin shrunk by ``alpha``, then adjusted for strength of schedule."""

    alpha: float = ALPHA
    sos_weight: float = SOS_WEIGHT
    sos_iters: int = SOS_ITERS

    def __post_init__(self) -> None:
        if not (math.isfinite(self.alpha) and self.alpha >= 0):
            raise ValueError(
                f"alpha must be a finite number of at least 0, not {self.alpha!r}"
            )
        if not math.isfinite(self.sos_weight):
            raise ValueError(
                f"sos_weight must be a finite number, not {self.sos_weight!r}"
            )

    @classmethod
    def shrunk(cls, alpha: float = ALPHA) -> RatingSpec:
        """Create a shrinkage-only spec with no strength-of-schedule adjustment."""
        return cls(alpha, 0.0, 0)

    @property
    def passes(self) -> int:
        """The number of strength-of-schedule iterations, or 0 if ``sos_weight`` is 0."""
        return max(self.sos_iters, 0) if self.sos_weight else 0


@dataclass(frozen=True)
class ForecastOptions:
    """Model and rating configuration for predicting matchups."""

    model_type: str = MODEL_TYPES[0]
    rating_col: str = RATING_COLUMNS[0]
    alpha: float = ALPHA
    sos_weight: float = SOS_WEIGHT
    sos_iters: int = SOS_ITERS

    def __post_init__(self) -> None:
        if self.model_type not in MODEL_TYPES:
            raise ValueError(
                f"model_type must be one of {MODEL_TYPES}, not {self.model_type!r}"
            )
        if self.rating_col not in RATING_COLUMNS:
            raise ValueError(
                f"rating_col must be one of {RATING_COLUMNS}, not {self.rating_col!r}"
            )
        RatingSpec(self.alpha, self.sos_weight, self.sos_iters)

    @property
    def ratings(self) -> dict[str, RatingSpec]:
        """Both rating specs for these options, keyed by column name."""
        sos_spec = RatingSpec(self.alpha, self.sos_weight, self.sos_iters)
        return {"rating_shrunk": RatingSpec.shrunk(self.alpha), "rating_sos": sos_spec}

    @property
    def rating(self) -> RatingSpec:
        """The rating spec used for rankings and predictions."""
        return self.ratings[self.rating_col]


DEFAULT_OPTIONS = ForecastOptions()
DEFAULT_RATINGS = DEFAULT_OPTIONS.ratings
