"""The league folder jobs in DuckDB SQL."""

from matchrank.plans.forecasts_sql import REPORT, baseline_margins, training_points
from matchrank.plans.inputs_sql import (
    NAME_KEY,
    NAME_LOOKUP,
    number,
    ridge,
    statement,
    strip_whitespace,
    team_table,
)
from matchrank.plans.rankings_sql import ranked
from matchrank.sources.roles import GAME_ROLES, MATCHUP_ROLES


def _cell(role: str) -> str:
    return f"cells[positions['{role}']]"


def _id(role: str) -> str:
    value = number(_cell(role), "DECIMAL(38, 18)")
    return f"CASE WHEN {value} = trunc({value}) THEN TRY_CAST({value} AS BIGINT) END AS {role}"


_ROLE_ROWS = ", ".join(
    f"({is_results}, {position}, '{role.name}', {role.required}, {list(role.aliases)})"
    for is_results, roles in ((True, GAME_ROLES), (False, MATCHUP_ROLES))
    for position, role in enumerate(roles)
)

_FILES = rf"""
    known_files AS (
        SELECT league_id, file_name, file_name = 'Train.csv' AS is_results,
            list_position(['Derbies.csv', 'Test.csv', 'Predictions.csv'], file_name) AS preference,
            [[nullif(if(regexp_full_match(cell, '(?s)".*"'), replace(cell[2:-2], '""', '"'), cell), '')
                    FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{{feff}}', ''), '\r?\n')
                IF NOT regexp_full_match(line, '[ \t]*')] AS lines
        FROM league_files WHERE is_results OR preference IS NOT NULL),
    roles (is_results, place, role_name, required, aliases) AS (VALUES {_ROLE_ROWS}),
    headers AS (
        SELECT league_id, file_name, unnest(lines[1]) AS header_cell, generate_subscripts(lines[1], 1)::INT AS column_no
        FROM known_files),
    matches AS (
        SELECT league_id, file_name, role_name, header_cell, column_no,
            list_position(aliases, regexp_replace(lower({strip_whitespace("header_cell")}), '[ -]', '_', 'g')) AS alias_no
        FROM headers, roles WHERE alias_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY league_id, file_name, role_name ORDER BY alias_no, column_no DESC) = 1),
    resolved AS (
        SELECT league_id, file_name, role_name, header_cell, column_no, place, required
        FROM known_files JOIN roles USING (is_results) LEFT JOIN matches USING (league_id, file_name, role_name)),
    layouts AS (
        SELECT league_id, file_name, map(list(role_name), list(column_no)) AS positions,
            arg_min(role_name, place) FILTER (required AND column_no IS NULL) AS missing_role,
            count(column_no) FILTER (role_name IN ('home_id', 'away_id')) = 2 AS has_ids
        FROM resolved GROUP BY ALL),
    chosen AS (
        FROM known_files JOIN layouts USING (league_id, file_name)
        QUALIFY row_number() OVER (PARTITION BY league_id, is_results ORDER BY preference) = 1),
    folders AS (
        SELECT league_id, m.file_name AS matchup_file,
            CASE WHEN r.file_name IS NULL THEN 'no_results_file'
                WHEN r.missing_role IS NOT NULL THEN 'results_column_missing'
                WHEN m.file_name IS NULL THEN 'no_matchup_file'
                WHEN m.missing_role IS NOT NULL THEN 'matchup_column_missing' ELSE 'ok' END AS status,
            CASE status WHEN 'results_column_missing' THEN r.missing_role
                WHEN 'matchup_column_missing' THEN m.missing_role END AS missing_role,
            CASE r.has_ids WHEN true THEN 'id' WHEN false THEN 'name' END AS key_mode
        FROM (SELECT DISTINCT league_id FROM league_files)
        LEFT JOIN (FROM chosen WHERE is_results) r USING (league_id)
        LEFT JOIN (FROM chosen WHERE NOT is_results) m USING (league_id)),
    records AS (
        SELECT league_id, file_name, is_results, has_ids, positions, unnest(lines[2:]) AS cells,
            generate_subscripts(lines[2:], 1) AS row_no
        FROM chosen WHERE missing_role IS NULL),
    results AS (
        SELECT league_id, row_no, {_id("home_id")}, {_cell("home_team")} AS home_team,
            {number(_cell("home_score"))} AS home_score, {_id("away_id")}, {_cell("away_team")} AS away_team,
            {number(_cell("away_score"))} AS away_score, has_ids
        FROM records WHERE is_results),
    pairings AS (
        SELECT league_id, row_no, file_name, {_cell("match_id")} AS match_id, {_id("team1_id")},
            {_cell("team1")} AS team1, {_id("team2_id")}, {_cell("team2")} AS team2
        FROM records WHERE NOT is_results)"""

# Encode ids as order-preserving strings so that they can share a key column with names.
_KEY = f"if(has_ids, lpad(({{side}}_id::HUGEINT + 9223372036854775808)::VARCHAR, 20, '0'), {NAME_KEY})"
_TEAMS = f"{_FILES}, {team_table('results', 'league_id', _KEY, 'has_ids', 'row_no')}"
_IS_READY = "grp IN (SELECT league_id FROM folders WHERE status = 'ok')"

FILE_SCHEMAS = statement(_FILES, "SELECT * EXCLUDE (place, required) FROM resolved")
FOLDER_STATUS = statement(_FILES, "FROM folders")
LEAGUE_GAMES = statement(_FILES, "SELECT * EXCLUDE has_ids FROM results")
LEAGUE_MATCHUPS = statement(_FILES, "FROM pairings")

LEAGUE_PREDICTIONS = statement(
    _TEAMS,
    NAME_LOOKUP,
    f"""SELECT league_id, row_no, {REPORT}
    FROM {baseline_margins("rating_shrunk", "(SELECT league_id AS grp, * FROM pairings)")} WHERE {_IS_READY}""",
)
LEAGUE_RANKINGS = statement(
    _TEAMS,
    f"SELECT grp AS league_id, Rank, Team, Rating FROM {ranked('rating_sos')} WHERE {_IS_READY}",
)
LEAGUE_MODELS = statement(
    _TEAMS,
    f"""SELECT grp AS league_id, n AS games_used, slope, intercept, rmse
    FROM {ridge(training_points("rating_shrunk"))} WHERE n > 0""",
)
