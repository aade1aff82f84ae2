"""Single-feature ridge regression models in DuckDB SQL."""

from matchrank.plans.forecasts_sql import training_points
from matchrank.plans.inputs_sql import TEAMS, ridge, statement


def _fit(rating_col: str) -> str:
    return f"""
        SELECT rating_col, coalesce(n, 0) AS games_used, coalesce(skipped, 0) AS games_skipped,
            slope, intercept, rmse, r2
        FROM (SELECT '{rating_col}' AS rating_col) LEFT JOIN {ridge(training_points(rating_col))} ON true"""


RIDGE_FITS = statement(TEAMS, f"{_fit('rating_shrunk')} UNION ALL {_fit('rating_sos')}")
FIT_METRICS = statement(
    TEAMS, f"SELECT games_used, rmse, r2 FROM ({_fit('rating_shrunk')})"
)
