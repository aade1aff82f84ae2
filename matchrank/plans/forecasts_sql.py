"""DuckDB reference queries for predictions and run requests."""

from matchrank.plans.inputs_sql import (
    FIXTURES,
    NAME_LOOKUP,
    SCORED,
    TEAMS,
    ridge,
    statement,
    strip_whitespace,
    team_table,
)

OUTCOME = """CASE WHEN m >= 0 THEN team1 ELSE team2 END AS PredictedWinner,
    round_even(abs(m) * 100, 0) / 100 AS PredictedMargin, round_even(m * 100, 0) / 100 AS Team1_WinMargin"""
REPORT = f"match_id AS GameID, team1 AS Team1, team2 AS Team2, {OUTCOME}"


def training_points(rating_col: str) -> str:
    """Build a subquery that selects each game's rating difference ``x`` and margin ``y``."""
    return f"""(
        SELECT s.grp, coalesce(h.{rating_col} - a.{rating_col}, 0) AS x, pf - pa AS y FROM sides s
        LEFT JOIN teams h ON h.grp = s.grp AND h.team_id IS NOT DISTINCT FROM s.team_id
        LEFT JOIN teams a ON a.grp = s.grp AND a.team_id IS NOT DISTINCT FROM s.opponent_id
        WHERE NOT is_away)"""


def baseline_margins(
    rating_col: str, fixtures: str = "(SELECT 0 AS grp, * FROM fixtures)"
) -> str:
    """Build a subquery that adds the baseline model's predicted margin ``m`` to the fixtures."""
    return f"""(
        SELECT f.*, coalesce(a.{rating_col}, 0) - coalesce(b.{rating_col}, 0) AS m FROM {fixtures} f
        LEFT JOIN named a ON a.grp = f.grp AND a.team = {strip_whitespace("team1")}
        LEFT JOIN named b ON b.grp = f.grp AND b.team = {strip_whitespace("team2")})"""


def linear_margins(
    rating_col: str,
    fixtures: str = "(SELECT 0 AS grp, * FROM fixtures)",
    suffix: str = "_id",
) -> str:
    """Build a subquery that adds the ridge model's predicted margin ``m`` to the fixtures.

    ``suffix`` selects the join key columns; pass an empty string to join on team names.
    """
    return f"""(
        SELECT f.*, intercept + slope * coalesce(a.{rating_col} - b.{rating_col}, 0) AS m
        FROM {fixtures} f JOIN {ridge(training_points(rating_col))} fit ON fit.grp = f.grp AND fit.n > 0
        LEFT JOIN teams a ON a.grp = f.grp AND a.team_id IS NOT DISTINCT FROM team1{suffix}
        LEFT JOIN teams b ON b.grp = f.grp AND b.team_id IS NOT DISTINCT FROM team2{suffix})"""


BASELINE_REPORT = statement(
    TEAMS,
    FIXTURES,
    NAME_LOOKUP,
    f"SELECT {REPORT} FROM {baseline_margins('rating_shrunk')}",
)
BASELINE_SHEET = statement(
    TEAMS,
    FIXTURES,
    NAME_LOOKUP,
    f"SELECT * EXCLUDE (grp, m), {OUTCOME} FROM {baseline_margins('rating_shrunk')}",
)
LINEAR_SHEET = statement(
    TEAMS,
    FIXTURES,
    f"SELECT * EXCLUDE (grp, m), {OUTCOME} FROM {linear_margins('rating_shrunk')}",
)

HOOKED_REPORT = statement(
    SCORED,
    team_table("(FROM scored WHERE home_score IS NOT NULL AND away_score IS NOT NULL)"),
    FIXTURES,
    NAME_LOOKUP,
    f"""SELECT {REPORT}, a.win_pct AS team1_win_pct, b.win_pct AS team2_win_pct FROM {baseline_margins("rating_shrunk")}
    LEFT JOIN stats a ON a.team_id = team1_id LEFT JOIN stats b ON b.team_id = team2_id""",
)

_VARIANTS = "baseline_shrunk, baseline_sos, linear_shrunk, linear_sos"
FORECAST_VARIANTS = statement(
    TEAMS,
    FIXTURES,
    NAME_LOOKUP,
    f"""SELECT match_id,
        round_even(a.m * 100, 0) / 100 AS baseline_shrunk, round_even(b.m * 100, 0) / 100 AS baseline_sos,
        round_even(c.m * 100, 0) / 100 AS linear_shrunk, round_even(d.m * 100, 0) / 100 AS linear_sos,
        greatest({_VARIANTS}) - least({_VARIANTS}) AS spread,
        greatest({_VARIANTS}) > 0 AND least({_VARIANTS}) < 0 AS is_contested
    FROM {baseline_margins("rating_shrunk")} a JOIN {baseline_margins("rating_sos")} b USING (match_id)
    JOIN {linear_margins("rating_shrunk")} c USING (match_id) JOIN {linear_margins("rating_sos")} d USING (match_id)""",
)

_REQUESTS = """
    asked AS (
        SELECT run_id, strftime(make_timestamp(epoch_us(requested_at)), '%Y%m%d_%H%M%S') AS run_stamp,
            coalesce(nullif(model_type, ''), 'baseline') AS model_type,
            coalesce(nullif(rating_col, ''), 'rating_shrunk') AS rating_col, coalesce(alpha, 5) AS alpha,
            coalesce(sos_weight, 0.3) AS sos_weight, coalesce(sos_iters, 5) AS sos_iters
        FROM run_requests),
    requests AS (
        SELECT * REPLACE (
                CASE WHEN isfinite(alpha) THEN alpha END AS alpha,
                CASE WHEN isfinite(sos_weight) THEN sos_weight END AS sos_weight),
            CASE WHEN model_type NOT IN ('baseline', 'linear') THEN 'bad_model_type'
                WHEN rating_col NOT IN ('rating_shrunk', 'rating_sos') THEN 'bad_rating_col'
                WHEN alpha < 0 OR NOT isfinite(alpha) THEN 'bad_alpha'
                WHEN NOT isfinite(sos_weight) THEN 'bad_sos_weight' ELSE 'ok' END AS status
        FROM asked)"""

RUN_OPTIONS = statement(_REQUESTS, "FROM requests")

_RUN_FIXTURES = (
    "(SELECT run_id AS grp, f.* FROM runs, fixtures f WHERE model_type = '{}')"
)
REQUESTED_PREDICTIONS = statement(
    _REQUESTS,
    "runs AS (FROM requests WHERE status = 'ok')",
    SCORED,
    team_table(
        "scored, runs",
        "run_id",
        options="alpha, sos_weight AS weight, if(rating_col = 'rating_sos', sos_iters, 0) AS passes",
    ),
    FIXTURES,
    NAME_LOOKUP,
    f"""SELECT grp AS run_id, {REPORT} FROM (
        FROM {baseline_margins("rating_sos", _RUN_FIXTURES.format("baseline"))}
        UNION ALL FROM {linear_margins("rating_sos", _RUN_FIXTURES.format("linear"))})""",
)
