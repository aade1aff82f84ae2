"""Rankings and standings in DuckDB SQL."""

from matchrank.plans.forecasts_sql import baseline_margins
from matchrank.plans.inputs_sql import (
    CLEAN,
    FIXTURES,
    NAME_LOOKUP,
    TEAMS,
    TEAMS_BY_NAME,
    statement,
    team_table,
)


def ranked(rating_col: str) -> str:
    """Return a subquery that ranks ``teams`` by ``rating_col`` within each group."""
    order_by = (
        f"round({rating_col}, 9) DESC NULLS LAST, team NULLS LAST, team_id NULLS LAST"
    )
    rank_expr = f"row_number() OVER (PARTITION BY grp ORDER BY {order_by})"
    return f"(SELECT grp, {rank_expr} AS Rank, team_id, team AS Team, {rating_col} AS Rating FROM teams)"


RANKINGS = statement(TEAMS, f"SELECT Rank, Team, Rating FROM {ranked('rating_shrunk')}")
SOS_RANKINGS = statement(
    TEAMS, f"SELECT Rank, Team, Rating FROM {ranked('rating_sos')}"
)
RANKINGS_BY_NAME = statement(
    TEAMS_BY_NAME, f"SELECT Rank, Team, Rating FROM {ranked('rating_shrunk')}"
)

RANKINGS_BY_STAT = statement(
    TEAMS,
    " UNION ALL ".join(
        f"SELECT '{stat}' AS stat, * EXCLUDE grp FROM {ranked(stat)}"
        for stat in (
            "win_pct",
            "avg_points_for",
            "avg_margin",
            "home_avg_margin",
            "away_avg_margin",
        )
    ),
)

RANKING_MOVEMENT = statement(
    TEAMS,
    f"before AS (SELECT DISTINCT ON (Team) * FROM {ranked('rating_shrunk')} ORDER BY Rank)",
    f"after AS (SELECT DISTINCT ON (Team) * FROM {ranked('rating_sos')} ORDER BY Rank)",
    """SELECT b.Team AS team, b.Rank AS rank_before, b.Rating AS rating_before, a.Rank AS rank_after,
        a.Rating AS rating_after, b.Rank - a.Rank AS places_gained
    FROM before b JOIN after a ON a.Team = b.Team""",
)

SEASON_RANKINGS = statement(
    CLEAN,
    team_table("clean", "season"),
    """ranks AS (
        SELECT grp AS season, team_id, games_played, rating_shrunk, rating_sos,
            row_number() OVER (PARTITION BY grp ORDER BY round(rating_sos, 9) DESC, team_id) AS season_rank
        FROM teams)""",
    """SELECT r.*, p.season_rank AS previous_rank
    FROM ranks r LEFT JOIN ranks p ON p.team_id = r.team_id AND p.season = r.season - 1""",
)

MONTHLY_RATING_HISTORY = statement(
    CLEAN,
    """history AS (
        SELECT m.month_start, team_id, count(*) AS games_played, sum(margin) / (count(*) + 5) AS rating_shrunk,
            row_number() OVER (PARTITION BY m.month_start ORDER BY round(rating_shrunk, 9) DESC, team_id) AS month_rank
        FROM (SELECT DISTINCT month_start FROM clean) m JOIN played p ON p.month_start <= m.month_start
        GROUP BY m.month_start, team_id)""",
    """SELECT *, lag(month_rank) OVER (PARTITION BY team_id ORDER BY month_start) - month_rank AS places_gained
    FROM history""",
)

PROJECTED_STANDINGS = statement(
    TEAMS,
    FIXTURES,
    NAME_LOOKUP,
    f"predicted AS {baseline_margins('rating_shrunk')}",
    """entries AS (
        SELECT team1_id AS team_id, team1_conf AS conference, m >= 0 AS wins FROM predicted
        UNION ALL SELECT team2_id, team2_conf, m < 0 FROM predicted)""",
    """homes AS (
        SELECT team_id, conference FROM entries WHERE conference IS NOT NULL GROUP BY team_id, conference
        QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, conference) = 1)""",
    """outlook AS (
        SELECT team_id, count(*) AS fixtures, count(*) FILTER (wins) AS predicted_wins
        FROM entries WHERE team_id IS NOT NULL GROUP BY ALL)""",
    """SELECT team_id, conference, fixtures, predicted_wins,
        (coalesce(wins, 0) + predicted_wins) / (coalesce(games_played, 0) + fixtures) AS projected_win_pct,
        row_number() OVER (PARTITION BY conference ORDER BY projected_win_pct DESC, team_id) AS place
    FROM outlook LEFT JOIN homes USING (team_id) LEFT JOIN stats USING (team_id)""",
)
