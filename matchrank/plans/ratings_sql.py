"""Team statistics and the standard ratings in DuckDB SQL."""

from matchrank.plans.inputs_sql import (
    SCORED,
    TEAMS,
    TEAMS_BY_NAME,
    statement,
    team_table,
)

SCHEDULE_EDGES = statement(
    TEAMS,
    "SELECT entry AS game_id, is_away, team_id, team, opponent_id, pf AS points_for, pa AS points_against FROM sides",
)
TEAM_AGGREGATES = statement(
    TEAMS, "SELECT * EXCLUDE (grp, rating, rating_shrunk, weight, passes) FROM stats"
)
TEAM_DIRECTORY = statement(TEAMS, "SELECT team_id, team FROM names")
NAME_DIRECTORY = statement(TEAMS_BY_NAME, "SELECT team_id, team FROM names")
TEAM_RECORD = statement(
    TEAMS, "SELECT team_id, games_played, wins, losses, win_pct FROM stats"
)
TEAM_SCORING = statement(
    TEAMS, "SELECT team_id, avg_points_for, avg_points_against, avg_margin FROM stats"
)
VENUE_SPLITS = statement(
    TEAMS,
    "SELECT team_id, home_games, away_games, home_avg_margin, away_avg_margin FROM stats",
)
SHRUNK_RATING = statement(
    TEAMS, "SELECT team_id, games_played, rating, rating_shrunk FROM stats"
)
SOS_RATING = statement(TEAMS, "SELECT team_id, rating_shrunk, rating_sos FROM teams")
TEAM_RATINGS = statement(TEAMS, "SELECT * EXCLUDE grp FROM teams")
TEAM_RATINGS_BY_NAME = statement(TEAMS_BY_NAME, "SELECT * EXCLUDE grp FROM teams")

OPPONENT_STRENGTH = statement(
    TEAMS,
    """SELECT s.team_id, count(*) AS games_played, count(DISTINCT opponent_id) AS opponents,
        avg(coalesce(rating_shrunk, 0)) AS opponent_strength
    FROM sides s LEFT JOIN stats t ON t.team_id = opponent_id WHERE s.team_id IS NOT NULL GROUP BY ALL""",
)

# 35 iterations are enough to converge, because 0.3 ** 35 is below double precision.
SOS_CONVERGED = statement(
    SCORED,
    "lengths (n) AS (VALUES (5), (35))",
    team_table(
        "scored, lengths",
        "n",
        options="5::DOUBLE AS alpha, 0.3::DOUBLE AS weight, n AS passes",
    ),
    """SELECT team_id, early.rating_shrunk, early.rating_sos, late.rating_sos AS rating_limit
    FROM teams early JOIN teams late USING (team_id) WHERE early.grp = 5 AND late.grp = 35""",
)
