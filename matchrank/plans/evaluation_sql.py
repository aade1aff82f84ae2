"""DuckDB reference queries for backtesting, hyperparameter tuning and calibration."""

from matchrank.plans.inputs_sql import (
    CLEAN,
    PREGAME,
    SPLIT,
    ridge,
    statement,
    team_table,
)
from matchrank.plans.rating_systems_sql import bayes_table, elo_table

_SCORES = """count(margin) AS test_games, avg(abs(margin - predicted)) AS mae,
    sqrt(avg((margin - predicted) ** 2)) AS rmse,
    avg(((round(predicted, 9) >= 0) = (margin > 0))::INT) FILTER (margin != 0) AS winner_accuracy"""

# CTEs for both models' predictions. Requires trials (grp, is_test, clean game columns)
# and ratings (grp, team_id, rating).
_PREDICTIONS = f"""
    rated AS (
        SELECT t.grp, is_test, margin, margin AS y, coalesce(h.rating - a.rating, 0) AS x,
            coalesce(h.rating, 0) - coalesce(a.rating, 0) AS difference
        FROM trials t LEFT JOIN ratings h ON h.grp = t.grp AND h.team_id = home_id
        LEFT JOIN ratings a ON a.grp = t.grp AND a.team_id = away_id),
    fits AS {ridge("(FROM rated WHERE NOT is_test)")},
    models (model_type) AS (VALUES ('baseline'), ('linear')),
    predictions AS (
        SELECT grp, model_type, margin,
            if(model_type = 'baseline', difference, coalesce(intercept + slope * x, 0)) AS predicted
        FROM models, rated LEFT JOIN fits USING (grp) WHERE is_test)"""

_SHRUNK_RATINGS = """ratings AS (
    SELECT grp, team_id, sum(p.margin) / (count(*) + 5) AS rating
    FROM trials JOIN played p USING (game_id) WHERE NOT is_test GROUP BY ALL)"""

HOLDOUT_SCORES = statement(
    SPLIT,
    team_table("train"),
    "choices (grp) AS (VALUES ('rating_shrunk'), ('rating_sos'))",
    "trials AS (SELECT *, played_on >= DATE '2024-01-01' AS is_test FROM choices, clean)",
    """ratings AS (
        SELECT c.grp, team_id, if(c.grp = 'rating_sos', rating_sos, rating_shrunk) AS rating
        FROM choices c, teams)""",
    _PREDICTIONS,
    f"""SELECT model_type, grp AS rating_col, {_SCORES}
    FROM (FROM models, choices) LEFT JOIN predictions USING (model_type, grp) GROUP BY ALL""",
)

WALK_FORWARD_SCORES = statement(
    CLEAN,
    """trials AS (
        SELECT m.month_start AS grp, c.month_start = m.month_start AS is_test, c.*
        FROM (SELECT DISTINCT month_start FROM clean) m JOIN clean c ON c.month_start <= m.month_start)""",
    _SHRUNK_RATINGS,
    _PREDICTIONS,
    f"""SELECT grp AS month_start, model_type, n AS train_games, {_SCORES}
    FROM predictions JOIN (SELECT grp, n FROM fits) USING (grp) GROUP BY ALL""",
)

CROSS_VALIDATION = statement(
    CLEAN,
    """trials AS (
        SELECT fold::INT AS grp, ((played_on - DATE '1970-01-01') % 5 + 5) % 5 = fold AS is_test, clean.*
        FROM range(5) folds(fold), clean)""",
    _SHRUNK_RATINGS,
    _PREDICTIONS,
    """SELECT grp AS fold, n AS train_games, count(*) AS test_games, slope, intercept, rmse AS train_rmse,
        sqrt(avg((margin - predicted) ** 2)) AS test_rmse
    FROM predictions JOIN fits USING (grp) WHERE model_type = 'linear' GROUP BY ALL""",
)

TUNING_GRID = statement(
    SPLIT,
    """grid AS (
        SELECT alpha, weight::DOUBLE AS weight, alpha * 100 + (weight * 10)::INT AS cell
        FROM (VALUES (0), (2), (5), (10), (20)) a(alpha), (VALUES (0), (0.3), (0.5)) w(weight))""",
    team_table("train, grid", "cell", options="alpha, weight, 5 AS passes"),
    """errors AS (
        SELECT alpha, weight, margin - (coalesce(h.rating_sos, 0) - coalesce(a.rating_sos, 0)) AS miss
        FROM grid LEFT JOIN test ON true LEFT JOIN teams h ON h.grp = cell AND h.team_id = home_id
        LEFT JOIN teams a ON a.grp = cell AND a.team_id = away_id)""",
    """SELECT alpha, weight AS sos_weight, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
        row_number() OVER (ORDER BY round(mae, 9), alpha, weight) = 1 AS is_best
    FROM errors GROUP BY alpha, weight""",
)

RATING_SYSTEM_PICKS = statement(
    SPLIT,
    team_table("train"),
    "trained_on AS (FROM played WHERE played_on < DATE '2024-01-01')",
    bayes_table("trained_on"),
    elo_table("trained_on"),
    """systems AS (UNPIVOT (
        SELECT team_id, win_pct, rating_shrunk, rating_sos, rating_bayes AS bayes, elo
        FROM teams JOIN bayes USING (team_id) JOIN elos USING (team_id))
        ON win_pct, rating_shrunk, rating_sos, bayes, elo INTO NAME rating_system VALUE rating)""",
    """picks AS (
        SELECT h.rating_system, (round(h.rating - a.rating, 9) >= 0) = (margin > 0) AS is_right
        FROM test JOIN systems h ON h.team_id = home_id
        JOIN systems a ON a.team_id = away_id AND a.rating_system = h.rating_system WHERE margin != 0)""",
    """SELECT rating_system, count(is_right) AS test_games, count(*) FILTER (is_right) AS right_picks,
        avg(is_right::INT) AS winner_accuracy
    FROM unnest(['win_pct', 'rating_shrunk', 'rating_sos', 'bayes', 'elo']) s(rating_system)
    LEFT JOIN picks USING (rating_system) GROUP BY ALL""",
)

MARGIN_CALIBRATION = statement(
    PREGAME,
    """SELECT greatest(-40, least(40, 2 * floor(round(rating_diff, 9) / 2)))::INT AS band_from,
        count(*) AS games_played, avg(rating_diff) AS avg_predicted, avg(margin) AS avg_actual,
        avg(abs(margin - rating_diff)) AS mae, avg((margin > 0)::INT) AS home_win_pct
    FROM pregame GROUP BY ALL""",
)

BIGGEST_UPSETS = statement(
    PREGAME,
    "decided AS (SELECT *, -sign(margin) * rating_diff AS rating_gap FROM pregame)",
    """SELECT season, row_number() OVER (PARTITION BY season ORDER BY round(rating_gap, 9) DESC, game_id)::INT AS place,
        game_id, if(margin > 0, home_id, away_id) AS winner_id, if(margin > 0, away_id, home_id) AS loser_id,
        rating_gap, abs(margin) AS won_by
    FROM decided WHERE round(rating_gap, 9) > 0 QUALIFY place <= 100""",
)
