"""DuckDB reference queries that fully recompute results and rankings with the feed applied."""

from matchrank.plans.inputs_sql import CELLS, SCORES, VALIDATED, statement, team_table

USABLE_REPORTS = """usable AS (
    SELECT DISTINCT * FROM result_feed
    WHERE kind IN ('result', 'void') AND game_id IS NOT NULL AND reported_at IS NOT NULL)"""

MERGED = f"""{VALIDATED}, {USABLE_REPORTS},
    original AS (SELECT game_id, {CELLS}, NULL::BIGINT AS report_id FROM validated WHERE NOT is_conflict),
    deciding AS (SELECT DISTINCT ON (game_id) * FROM usable ORDER BY reported_at DESC, report_id DESC),
    merged AS (
        FROM original ANTI JOIN deciding USING (game_id)
        UNION ALL SELECT game_id, {CELLS}, report_id FROM deciding WHERE kind = 'result')"""

MERGED_RESULTS = statement(MERGED, "FROM merged")

REFRESHED_RANKINGS = statement(
    MERGED,
    f"""states AS (
        SELECT *, {SCORES} FROM (SELECT 'before' AS state, * FROM original UNION ALL SELECT 'after', * FROM merged))""",
    team_table("states", "state"),
    """ranks AS (
        SELECT *, row_number() OVER (PARTITION BY grp ORDER BY round(rating_shrunk, 9) DESC, team_id) AS rank
        FROM stats WHERE team_id IS NOT NULL)""",
    """SELECT team_id,
        coalesce(b.games_played, 0) AS games_before, b.rating_shrunk AS rating_before, b.rank AS rank_before,
        coalesce(a.games_played, 0) AS games_after, a.rating_shrunk AS rating_after, a.rank AS rank_after
    FROM (FROM ranks WHERE grp = 'before') b FULL JOIN (FROM ranks WHERE grp = 'after') a USING (team_id)""",
)
