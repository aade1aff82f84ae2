"""Data quality checks in DuckDB SQL."""

from matchrank.plans.inputs_sql import (
    FIXTURES,
    NAME_LOOKUP,
    SCORED,
    TEAMS,
    VALIDATED,
    statement,
    strip_whitespace,
)

GAME_STATUSES = statement(
    VALIDATED,
    "SELECT game_id, copies::BIGINT AS copies, status, played_on FROM validated",
)
PARSED_SCORES = statement(
    SCORED, "SELECT game_id, home_pts, home_score, away_pts, away_score FROM scored"
)

IDENTITY_CONFLICTS = statement(
    TEAMS,
    """SELECT s.team_id, s.team, count(*) OVER (PARTITION BY s.team_id) AS names_of_id,
        count(*) OVER (PARTITION BY s.team) AS ids_of_name, count(*) AS appearances, min(entry) AS first_game_id,
        coalesce(s.team = n.team, false) AS is_display_name
    FROM sides s JOIN names n ON n.team_id = s.team_id WHERE s.team IS NOT NULL
    GROUP BY s.team_id, s.team, n.team QUALIFY names_of_id > 1 OR ids_of_name > 1""",
)

MATCHUP_COVERAGE = statement(
    TEAMS,
    FIXTURES,
    NAME_LOOKUP,
    """entries AS (
        SELECT match_id, 1 AS side_no, team1_id AS team_id, team1 AS team FROM fixtures
        UNION ALL SELECT match_id, 2, team2_id, team2 FROM fixtures)""",
    f"""SELECT match_id, side_no, e.team_id, n.team_id AS id_by_name,
        CASE WHEN i.team_id = n.team_id THEN 'agree' WHEN i.team_id != n.team_id THEN 'differ'
            WHEN i.team_id IS NOT NULL THEN 'id_only' WHEN n.team_id IS NOT NULL THEN 'name_only'
            ELSE 'unknown' END AS verdict
    FROM entries e LEFT JOIN names i ON i.team_id = e.team_id LEFT JOIN named n ON n.team = {strip_whitespace("e.team")}""",
)
