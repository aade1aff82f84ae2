"""DuckDB reference queries for the feature tables."""

from matchrank.plans.inputs_sql import (
    CLEAN,
    FIXTURES,
    NAME_LOOKUP,
    PREGAME,
    TEAMS,
    statement,
    strip_whitespace,
)

TRAINING_FEATURES = statement(
    TEAMS,
    """SELECT game_id, home_id, away_id, h.rating_shrunk - a.rating_shrunk AS rating_diff,
        home_score - away_score AS margin
    FROM scored JOIN stats h ON h.team_id IS NOT DISTINCT FROM home_id
    JOIN stats a ON a.team_id IS NOT DISTINCT FROM away_id""",
)

_RATING_LOOKUP = f"""{TEAMS}, {FIXTURES}, {NAME_LOOKUP}, looked_up AS (
    SELECT f.*, coalesce(a.rating_shrunk, 0) AS team1_rating, coalesce(b.rating_shrunk, 0) AS team2_rating
    FROM fixtures f
    LEFT JOIN named a ON a.team = {strip_whitespace("team1")} LEFT JOIN named b ON b.team = {strip_whitespace("team2")})"""

RATINGS_BY_NAME = statement(
    _RATING_LOOKUP,
    "SELECT match_id, team1, team1_rating, team2, team2_rating FROM looked_up",
)
MATCHUP_FEATURES = statement(
    _RATING_LOOKUP,
    """SELECT match_id, team1_rating, team2_rating, coalesce(a.rating_shrunk - b.rating_shrunk, 0) AS rating_diff
    FROM looked_up LEFT JOIN stats a ON a.team_id IS NOT DISTINCT FROM team1_id
    LEFT JOIN stats b ON b.team_id IS NOT DISTINCT FROM team2_id""",
)

PREGAME_RATINGS = statement(
    PREGAME,
    "SELECT game_id, played_on, home_prior, away_prior, home_rating, away_rating, rating_diff, margin FROM pregame",
)

REST_DAYS = statement(
    CLEAN,
    """SELECT game_id, team_id, played_on,
        (played_on - max(played_on) OVER (days RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))::INT
            AS rest_days,
        count(*) OVER (days RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS games_last_week,
        count(*) OVER (PARTITION BY team_id, played_on) - 1 AS other_games_today
    FROM played WINDOW days AS (PARTITION BY team_id ORDER BY played_on)""",
)

RECENT_FORM = statement(
    CLEAN,
    "numbered AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY played_on, game_id) AS n FROM played)",
    """SELECT game_id, team_id, count(*) OVER form AS form_games, count(*) FILTER (margin > 0) OVER form AS form_wins,
        avg(margin) OVER form AS form_margin,
        n - 1 - coalesce(max(n) FILTER (margin <= 0) OVER earlier, 0) AS win_streak
    FROM numbered WINDOW form AS (PARTITION BY team_id ORDER BY n ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        earlier AS (PARTITION BY team_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)

HEAD_TO_HEAD = statement(
    CLEAN,
    FIXTURES,
    """SELECT match_id, count(margin) AS meetings, count(*) FILTER (margin > 0) AS team1_wins,
        count(*) FILTER (margin < 0) AS team2_wins, count(*) FILTER (margin = 0) AS draws, avg(margin) AS avg_margin,
        max(played_on) AS last_played_on, last(margin ORDER BY played_on, game_id) AS last_margin
    FROM fixtures LEFT JOIN played ON team_id = team1_id AND opponent_id = team2_id GROUP BY match_id""",
)

COMMON_OPPONENTS = statement(
    CLEAN,
    FIXTURES,
    "against AS (SELECT team_id, opponent_id, avg(margin) AS margin FROM played GROUP BY ALL)",
    """shared AS (
        SELECT match_id, a.margin AS first, b.margin AS second FROM fixtures JOIN against a ON a.team_id = team1_id
        JOIN against b ON b.team_id = team2_id AND b.opponent_id = a.opponent_id WHERE team1_id != team2_id)""",
    """SELECT match_id, count(first) AS common_opponents, avg(first) AS team1_margin, avg(second) AS team2_margin
    FROM fixtures LEFT JOIN shared USING (match_id) GROUP BY match_id""",
)

HOME_ADVANTAGE = statement(
    CLEAN,
    """SELECT CASE WHEN grouping(season) = 1 THEN 'all' WHEN grouping(home_conf) = 1 THEN 'season' ELSE 'conference' END
            AS grain,
        season, home_conf AS conference, count(*) AS games_played, avg(margin) AS avg_margin,
        avg((margin > 0)::INT) AS home_win_pct, stddev_samp(margin) / sqrt(count(*)) AS margin_stderr
    FROM clean GROUP BY ROLLUP (season, home_conf) HAVING count(*) > 0""",
)

CONFERENCE_STRENGTH = statement(
    CLEAN,
    """SELECT conference, opponent_conference, count(*) AS games_played, count(*) FILTER (margin > 0) AS wins,
        count(*) FILTER (margin = 0) AS draws, avg(margin) AS avg_margin
    FROM (SELECT home_conf AS conference, away_conf AS opponent_conference, margin FROM clean
        UNION ALL SELECT away_conf, home_conf, -margin FROM clean)
    WHERE conference != opponent_conference GROUP BY ALL""",
)
