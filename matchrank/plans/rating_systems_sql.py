"""Closed-form and fixed-iteration rating systems in DuckDB SQL."""

from matchrank.plans.inputs_sql import CLEAN, statement


def bayes_table(sides_table: str) -> str:
    """Return the CTEs for ``bayes``, the empirical Bayes ratings computed from ``sides_table``."""
    return f"""
    means AS (SELECT team_id, count(*) AS n, avg(margin) AS m FROM {sides_table} GROUP BY ALL),
    scatter AS (
        SELECT sum((margin - m) ** 2) / nullif(count(*) - count(DISTINCT team_id), 0) AS noise
        FROM {sides_table} JOIN means USING (team_id)),
    prior AS (SELECT noise, avg(m * m - noise / n) AS spread FROM means, scatter GROUP BY noise),
    bayes AS (
        SELECT team_id, n AS games_played, m AS avg_margin, CASE WHEN spread > 0 THEN noise / spread END AS alpha,
            coalesce(n / (n + alpha) * m, 0) AS rating_bayes, sqrt(noise / (n + alpha)) AS rating_sd
        FROM means, prior)"""


def elo_table(sides_table: str) -> str:
    """Return the CTEs for ``elos``, the monthly Elo ratings computed from ``sides_table``."""
    return f"""
    monthly AS (SELECT *, dense_rank() OVER (ORDER BY month_start) AS month_no FROM {sides_table}),
    replay AS (
        SELECT DISTINCT 0::BIGINT AS month_no, team_id, 0::BIGINT AS games_played, 1500::DOUBLE AS elo FROM monthly
        UNION ALL
        SELECT own.month_no + 1, own.team_id, own.games_played + count(margin),
            own.elo + coalesce(least(20, 700 / count(margin))
                * sum((sign(margin) + 1) / 2 - 1 / (1 + 10 ** ((other.elo - own.elo) / 400))), 0)
        FROM replay own
        LEFT JOIN monthly g ON g.team_id = own.team_id AND g.month_no = own.month_no + 1
        LEFT JOIN replay other ON other.team_id = g.opponent_id
        WHERE own.month_no < (SELECT max(month_no) FROM monthly)
        GROUP BY own.month_no, own.team_id, own.games_played, own.elo),
    elos AS (
        SELECT team_id, max(games_played) AS games_played, arg_max(elo, month_no) AS elo, max(replay.elo) AS peak_elo
        FROM replay GROUP BY team_id)"""


BAYESIAN_RATINGS = statement(CLEAN, bayes_table("played"), "FROM bayes")
ELO_RATINGS = statement(CLEAN, elo_table("played"), "FROM elos")

WIN_GRAPH_RATINGS = statement(
    CLEAN,
    """nodes AS (
        SELECT team_id, count(*) FILTER (margin < 0) AS defeats, count(*) OVER () AS n FROM played GROUP BY team_id)""",
    """flow AS (
        SELECT 0 AS pass, team_id, defeats, n, 1 / n AS credit FROM nodes
        UNION ALL
        SELECT own.pass + 1, own.team_id, own.defeats, own.n,
            0.15::DOUBLE / own.n + 0.85::DOUBLE * (unclaimed / own.n + coalesce(sum(loser.credit / loser.defeats), 0))
        FROM (SELECT *, sum(if(defeats = 0, credit, 0)) OVER () AS unclaimed FROM flow WHERE pass < 20) own
        LEFT JOIN played g ON g.team_id = own.team_id AND g.margin > 0
        LEFT JOIN flow loser ON loser.team_id = g.opponent_id
        GROUP BY own.pass, own.team_id, own.defeats, own.n, unclaimed)""",
    "SELECT team_id, defeats, credit FROM flow WHERE pass = 20",
)
