"""Test data and row builders. All names, scores, invalid values and malformed files are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchrank import conform_games, conform_matchups
from matchrank.operators.validation import RESULT_COLUMNS, clean_games
from matchrank.scaling.scratch import materialize
from matchrank.sources.tables import SCHEMAS

TEAM_NAMES = {1: "Ash", 2: "Birch", 3: "Cedar", 4: "Dune"}
MAX_ID = 2**63 - 1
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)


def make_game(
    game_id, home_id, home_pts, away_id, away_pts, game_date="5/1/2023", **overrides
) -> dict:
    """Build a row for the games table."""
    row = {"game_id": game_id, "game_date": game_date}
    for side, team_id, points in (
        ("home", home_id, home_pts),
        ("away", away_id, away_pts),
    ):
        row[f"{side}_id"] = team_id
        row[f"{side}_team"] = TEAM_NAMES.get(team_id, f"Team {team_id}")
        row[f"{side}_pts"] = None if points is None else str(points)
    return row | overrides


def make_matchup(game_id, team1_id, team2_id, **overrides) -> dict:
    """Build a row for the matchups table."""
    names = {
        "team1": TEAM_NAMES.get(team1_id, f"Team {team1_id}"),
        "team2": TEAM_NAMES.get(team2_id, f"Team {team2_id}"),
    }
    return (
        {"game_id": game_id, "team1_id": team1_id, "team2_id": team2_id}
        | names
        | overrides
    )


def make_report(
    report_id, offset_hours, fields, kind="result", delay=timedelta(minutes=1)
) -> dict:
    """Build a result feed row reported ``offset_hours`` hours after :data:`BASE_TIMESTAMP`."""
    reported_at = BASE_TIMESTAMP + timedelta(hours=offset_hours)
    return {
        "report_id": report_id,
        "received_at": reported_at + delay,
        "reported_at": reported_at,
        "kind": kind,
    } | fields


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of input table ``table_name``; omitted fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_games_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows``, conformed to the canonical games schema."""
    return conform_games(make_input_df(spark, "games", rows))


def make_clean_games_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Clean the games in ``rows`` and materialize the result."""
    return materialize(clean_games(make_input_df(spark, "games", rows), RESULT_COLUMNS))


def make_matchups_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows``, conformed to the canonical matchups schema."""
    return conform_matchups(make_input_df(spark, "matchups", rows))


# Small enough to check by hand: a draw, a rematch, and a team that never plays at home.
SMALL_LEAGUE = [
    make_game(1, 1, 30, 2, 20),
    make_game(2, 2, 25, 3, 25),
    make_game(3, 3, 10, 1, 24),
    make_game(4, 1, 18, 2, 22),
    make_game(5, 3, 28, 4, 16),
]
SMALL_MATCHUPS = [
    make_matchup(101, 1, 2),
    make_matchup(102, 4, 3),
    make_matchup(103, 1, 99, team2="Zed"),
    make_matchup(104, 98, 99, team1="Yew", team2="Zed"),
    make_matchup(105, 2, 3, team1=" Birch ", team1_winmargin=999.0),
]

_EDGE_CASE_GAMES = [
    *SMALL_LEAGUE,
    *[
        make_game(6, 1, "64.5", 3, " +6e1\t", "03/09/2024", remarks=remark)
        for remark in (None, "", 'a "b",\r\nc\\')
    ],
    make_game(7, 1, 50, 2, 40, home_conf=""),
    make_game(7, 1, 50, 2, 40, home_conf=None),
    make_game(8, 1, 50, 2, 40),
    make_game(8, 1, "50.0", 2, 40),
    make_game(9, None, 70, 4, 10, home_team="Ash"),
    make_game(10, None, 1, None, 2, home_team=None, away_team=""),
    make_game(11, 5, 40, 5, 30, home_team="\u3000\xa0"),
    make_game(12, 6, "forfeit", None, 33, away_team="NA"),
    make_game(13, 2, "NaN", 4, "1e999", "2/30/2023"),
    make_game(14, 4, 9, 2, 8, " 5/1/2023"),
    make_game(
        15,
        0,
        -1,
        -7,
        0,
        "12/31/1969",
        home_team="Birch",
        away_team="\U0001f985",
        home_conf="North",
    ),
    make_game(
        16,
        MAX_ID,
        12,
        0,
        12,
        "1/1/2024",
        home_team="\uffee",
        home_conf="north ",
        away_conf="North",
    ),
    make_game(17, 7, 20, 8, 10, home_team=None),
    make_game(17, 7, 20, 8, 10, home_team="Zelkova"),
    make_game(17, 7, 20, 8, 10, home_team="Elm"),
    make_game(18, 9, 5, 10, 5, home_team=" Padded ", away_team='"Quoted", \\ too'),
    *[
        make_game(20 + i, 11, 60 - i * (i == 3) * 9, 12, 50, "6/6/2024")
        for i in range(12)
    ],
]

_EDGE_CASE_MATCHUPS = [
    *SMALL_MATCHUPS,
    make_matchup(106, None, 1, team1=None, team2="\xa0Ash\t", team2_conf="North"),
    make_matchup(107, None, None, team1="", team2=" "),
    make_matchup(108, 3, 3, team1_conf="b", team2_conf="B"),
    make_matchup(109, 2, 1, team1="birch", team1_conf=""),
    make_matchup(110, 9, 10, team1=" Padded ", team2='"Quoted", \\ too'),
    make_matchup(111, MAX_ID, -7, team1="two\nlines", team2="\U0001f985"),
    make_matchup(112, 1, 4),
]

_EDGE_CASE_REPORTS = [
    make_report(1, 5, make_game(100, 1, 61, 2, 60)),
    make_report(1, 5, make_game(100, 1, 61, 2, 60)),
    make_report(2, 4, make_game(100, 1, 0, 2, 99), delay=timedelta(days=40)),
    make_report(3, 6, make_game(101, 3, "1e20", 4, "0.1")),
    make_report(4, 900, make_game(101, 2, 55, 77, 50, home_conf="")),
    make_report(5, 7, {"game_id": 18}, kind="void"),
    make_report(6, 6, make_game(18, 9, 80, 10, 5), delay=timedelta(days=45)),
    make_report(7, 8, {"game_id": 1}, kind="void", delay=timedelta(hours=1)),
    make_report(
        8,
        8,
        make_game(1, 1, 31, None, "x", "TBD"),
        delay=timedelta(hours=1, microseconds=1),
    ),
    make_report(9, 9, {"game_id": 999}, kind="void", delay=timedelta(hours=-3)),
    make_report(10, 9, make_game(8, 1, 50, 2, 40)),
    make_report(11, 10, make_game(2, 2, 90, 3, 0), kind="Result"),
    make_report(12, 10, make_game(None, 2, 90, 3, 0)),
    make_report(13, 10, make_game(2, 2, 90, 3, 0, reported_at=None)),
]

_EDGE_CASE_FILES = {
    (1, "Train.csv"): (
        '\ufeff\r\n \t\r\n"Home Team", AWAY-TEAM\xa0,HomePts,home_score,AwayPts,awaypts,HomeID,Away ID\r\n'
        '"Ash, ""the"" old",NA,30,0,0,20,12.0,0012\r\n'
        "\r\n"
        'Birch,"",1e1,,,x,9007199254740993,-3,surplus\r\n'
        ",,\r\n"
        "Birch, Cedar ,7,,,3,9223372036854775808,12.5\r\n"
        "Birch,Cedar,7,,,3,1.20e2,T12\r\n"
        "Short"
    ),
    (1, "Test.csv"): "id,GameID,home,Team1,away\nx,007,,Birch,NA\n,, , Birch ,\n",
    (1, "Predictions.csv"): "Team1,Team2\nnever,read\n",
    (2, "Train.csv"): "",
    (2, "Derbies.csv"): "TeamA,Team_B,team1 id\nAsh,Birch,1\n",
    (3, "Train.csv"): "hometeam,awayteam,homepts,awaypts\n",
    (3, "Predictions.csv"): "team1,team2\nAsh,Birch\n",
    (4, "train.csv"): "hometeam,awayteam,homepts,awaypts\nAsh,Birch,1,2\n",
    (
        5,
        "Train.csv",
    ): "hometeam,awayteam,homepts,awaypts,homeid\nAsh, ,9,2,1\nAsh,Birch,4,4,1\nAsh,Ash,1,2,1\n",
    (5, "Derbies.csv"): "Team 1,Team2\nAsh,Birch\n",
    (5, "Test.csv"): "Team1,Team2\nAsh,Birch\n",
    (6, "Train.csv"): "hometeam,awayteam,homepts\nAsh,Birch,1\n",
    (7, "Train.csv"): "hometeam,awayteam,homepts,awaypts\nAsh,Birch,1,2\n",
}

_EDGE_CASE_OPTIONS = [
    {
        "model_type": "",
        "rating_col": "rating_sos",
        "alpha": 0.0,
        "sos_weight": -0.5,
        "sos_iters": 3,
    },
    {"model_type": "linear", "rating_col": "rating_sos", "sos_iters": -2},
    {"rating_col": " rating_sos"},
    {"alpha": float("inf"), "sos_weight": float("-inf")},
]

EDGE_CASE_ROWS = {
    "games": _EDGE_CASE_GAMES,
    "matchups": _EDGE_CASE_MATCHUPS,
    "result_feed": _EDGE_CASE_REPORTS,
    "league_files": [
        {"league_id": league, "file_name": name, "file_text": text}
        for (league, name), text in _EDGE_CASE_FILES.items()
    ],
    "run_requests": [
        {
            "run_id": run_id,
            "requested_at": BASE_TIMESTAMP + timedelta(microseconds=999_999),
            **options,
        }
        for run_id, options in enumerate(_EDGE_CASE_OPTIONS)
    ],
}
