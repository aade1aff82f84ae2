"""Shared common table expressions (CTEs) and helpers for building the jobs' DuckDB queries."""

# RE2 character classes for ASCII and Unicode whitespace.
_ASCII_SPACE = r"[\t-\r ]"
_UNICODE_SPACE = r"[\t-\r \x{85}\p{Z}]"


def statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by the final SELECT."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g')"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, yielding null if it is invalid."""
    numeric_text = rf"regexp_extract({expr}, '^{_ASCII_SPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_ASCII_SPACE}*$', 1)"
    return f"CASE WHEN isfinite(TRY_CAST({numeric_text} AS DOUBLE)) THEN TRY_CAST({numeric_text} AS {sql_type}) END"


def day(expr: str) -> str:
    """Return SQL that parses ``expr`` as a month/day/year date, yielding null if it is invalid."""
    matches_format = rf"regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d') AND NOT ends_with({expr}, '0000')"
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"


def ridge(training_table: str) -> str:
    """Return a subquery with the ridge fit of ``y`` on ``x`` and its error metrics for each ``grp``."""
    return f"""(
        SELECT grp, n, skipped, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
            CASE WHEN n < 2 THEN NULL WHEN min(y) = max(y) THEN 1
                ELSE 1 - sum((y - intercept - slope * x) ** 2) / (n * var_pop(y)) END AS r2
        FROM {training_table} JOIN (
            SELECT grp, count(y) AS n, count(*) - n AS skipped, regr_sxy(y, x) / (regr_sxx(y, x) + 1) AS slope,
                avg(y) - slope * regr_avgx(y, x) AS intercept
            FROM {training_table} GROUP BY grp) USING (grp)
        GROUP BY grp, n, skipped, slope, intercept)"""


def team_table(
    games_table: str = "scored",
    group_key: str = "0",
    key: str = "{side}_id",
    by_id: str = "true",
    order_key: str = "game_id",
    options: str = "5::DOUBLE AS alpha, 0.3::DOUBLE AS weight, 5 AS passes",
) -> str:
    """Return the CTEs for ``sides``, ``stats`` and the full team table ``teams``, computed per ``group_key``."""
    home_key = key.format(side="home")
    away_key = key.format(side="away")
    return f"""
    sides AS (
        SELECT {group_key} AS grp, {options}, {by_id} AS by_id, {order_key} AS entry, false AS is_away, {home_key} AS team_id,
            home_team AS team, {away_key} AS opponent_id, home_score AS pf, away_score AS pa FROM {games_table}
        UNION ALL
        SELECT {group_key}, {options}, {by_id}, {order_key}, true, {away_key}, away_team, {home_key}, away_score, home_score
        FROM {games_table}),
    names AS (
        SELECT grp, team_id, team, alpha, weight, passes FROM sides WHERE by_id OR team_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY grp, team_id ORDER BY is_away, entry, team NULLS LAST) = 1),
    stats AS (
        SELECT n.grp, n.team_id, n.team, count(s.team_id) AS games_played, count(*) FILTER (pf > pa) AS wins,
            games_played - wins AS losses, wins / greatest(games_played, 1) AS win_pct,
            coalesce(sum(pf) / games_played, 0) AS avg_points_for,
            coalesce(sum(pa) / games_played, 0) AS avg_points_against,
            (coalesce(sum(pf), 0) - coalesce(sum(pa), 0)) / greatest(games_played, 1) AS avg_margin,
            count(*) FILTER (NOT is_away) AS home_games, count(*) FILTER (is_away) AS away_games,
            CASE WHEN count(pf - pa) FILTER (NOT is_away) = home_games
                THEN coalesce(avg(pf - pa) FILTER (NOT is_away), 0) END AS home_avg_margin,
            CASE WHEN count(pf - pa) FILTER (is_away) = away_games
                THEN coalesce(avg(pf - pa) FILTER (is_away), 0) END AS away_avg_margin,
            avg_margin AS rating, games_played / nullif(games_played + n.alpha, 0) * avg_margin AS rating_shrunk,
            n.weight, n.passes
        FROM names n LEFT JOIN sides s ON s.grp = n.grp AND s.team_id = n.team_id
        GROUP BY n.grp, n.team_id, n.team, n.alpha, n.weight, n.passes),
    strengths AS (
        SELECT 0 AS pass, grp, team_id, rating_shrunk AS strength FROM stats
        UNION ALL
        SELECT own.pass + 1, t.grp, t.team_id, t.rating_shrunk + t.weight * coalesce(avg(other.strength), 0)
        FROM strengths own
        JOIN stats t ON t.grp = own.grp AND t.team_id IS NOT DISTINCT FROM own.team_id AND own.pass < t.passes
        LEFT JOIN sides s ON s.grp = t.grp AND s.team_id = t.team_id
        LEFT JOIN strengths other ON other.grp = s.grp AND other.team_id IS NOT DISTINCT FROM s.opponent_id
        GROUP BY own.pass, t.grp, t.team_id, t.rating_shrunk, t.weight),
    teams AS (
        SELECT t.* EXCLUDE (weight, passes), strength AS rating_sos FROM stats t JOIN strengths s
        ON s.grp = t.grp AND s.team_id IS NOT DISTINCT FROM t.team_id AND s.pass = greatest(t.passes, 0))"""


NAME_KEY = "CASE WHEN NOT regexp_full_match({side}_team, '[\\t-\\r \\x85\\pZ]*') THEN {side}_team END"

CELLS = """nullif(game_date, '') AS game_date, nullif(home_conf, '') AS home_conf, home_id,
    nullif(home_team, '') AS home_team, nullif(home_pts, '') AS home_pts, nullif(away_conf, '') AS away_conf,
    away_id, nullif(away_team, '') AS away_team, nullif(away_pts, '') AS away_pts"""
SCORES = f"{number('home_pts')} AS home_score, {number('away_pts')} AS away_score"

SCORED = f"scored AS (SELECT game_id, {CELLS}, {SCORES} FROM games)"
TEAMS = f"{SCORED}, {team_table()}"
TEAMS_BY_NAME = f"{SCORED}, {team_table(key=NAME_KEY, by_id='false')}"

FIXTURES = """fixtures AS (
    SELECT game_id AS match_id, nullif(game_date, '') AS game_date, nullif(team1_conf, '') AS team1_conf, team1_id,
        nullif(team1, '') AS team1, nullif(team2_conf, '') AS team2_conf, team2_id, nullif(team2, '') AS team2
    FROM matchups)"""

# Deduplicate teams by name, keeping the highest id.
NAME_LOOKUP = """named AS (
    FROM teams WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grp, team ORDER BY team_id DESC NULLS LAST) = 1)"""

VALIDATED = f"""
    versions AS (SELECT game_id, {CELLS}, count(*) AS copies FROM games GROUP BY ALL),
    validated AS (
        SELECT * REPLACE (sum(copies) OVER game AS copies), {SCORES}, count(*) OVER game > 1 AS is_conflict,
            CASE WHEN NOT is_conflict THEN {day("game_date")} END AS played_on,
            CASE WHEN is_conflict THEN 'conflict' WHEN home_id IS NULL OR away_id IS NULL THEN 'missing_id'
                WHEN home_id = away_id THEN 'same_team' WHEN home_score + away_score IS NULL THEN 'bad_score'
                WHEN played_on IS NULL THEN 'bad_date' ELSE 'clean' END AS status
        FROM versions WINDOW game AS (PARTITION BY game_id) QUALIFY row_number() OVER game = 1)"""

CLEAN = f"""{VALIDATED},
    clean AS (
        SELECT *, home_score - away_score AS margin, year(played_on)::INT AS season,
            date_trunc('month', played_on)::DATE AS month_start
        FROM validated WHERE status = 'clean'),
    played AS (
        SELECT game_id, played_on, month_start, home_id AS team_id, away_id AS opponent_id, margin FROM clean
        UNION ALL
        SELECT game_id, played_on, month_start, away_id, home_id, away_score - home_score FROM clean)"""

SPLIT = f"""{CLEAN},
    train AS (FROM clean WHERE played_on < DATE '2024-01-01'),
    test AS (FROM clean WHERE played_on >= DATE '2024-01-01')"""

PREGAME = f"""{CLEAN},
    known AS (
        SELECT game_id, team_id, count(*) OVER earlier AS games, coalesce(sum(margin) OVER earlier, 0) AS net
        FROM played WINDOW earlier AS (
            PARTITION BY team_id ORDER BY played_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)),
    pregame AS (
        SELECT c.*, h.games AS home_prior, a.games AS away_prior, h.net / (h.games + 5) AS home_rating,
            a.net / (a.games + 5) AS away_rating, home_rating - away_rating AS rating_diff
        FROM clean c
        JOIN known h ON h.game_id = c.game_id AND h.team_id = home_id
        JOIN known a ON a.game_id = c.game_id AND a.team_id = away_id)"""
