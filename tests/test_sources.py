"""Tests for file readers and writers. The malformed headers and values are synthetic test data."""

import csv
import io
import itertools
import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from matchrank import conform_games, conform_matchups, read_games, read_matchups
from matchrank.operators.teams import team_aggregates
from matchrank.plans import leagues
from matchrank.sources.csv_files import find_matchup_file, write_csv
from matchrank.sources.incremental import AppendTable, UpsertTable
from matchrank.sources.roles import MissingColumnError
from matchrank.sources.tables import create_small_df, store
from tests.compare import assert_rows
from tests.conftest import configured


def write_csv_file(directory, text, filename="Train.csv"):
    (directory / filename).write_bytes(text.encode())
    return directory / filename


@pytest.fixture(params=["7", "128m"])
def any_split_size(request, spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_column_mapping_prefers_highest_priority_alias_and_last_duplicate_header(
    spark, tmp_path
):
    header = (
        '\ufeff"Home-Team", AWAY TEAM ,home_score,HomePts,AwayPts,awaypts,,Venue.Name'
    )
    games = read_games(
        spark, write_csv_file(tmp_path, f"{header}\r\nAsh,NA,1,2,3,4,5,Park\r\n")
    )
    assert games.drop("entry_order").first().asDict() == {
        "home_team": "Ash",
        "away_team": "NA",
        "home_score_3": "1",
        "home_score": 2.0,
        "AwayPts": "3",
        "away_score": 4.0,
        "_7": "5",
        "Venue.Name": "Park",
        "Home-Team": "Ash",
        " AWAY TEAM ": "NA",
        "HomePts": "2",
        "awaypts_6": "4",
    }


def test_skips_blank_lines_and_keeps_malformed_rows(spark, tmp_path, any_split_size):
    path = write_csv_file(
        tmp_path,
        "\nID,GameID,Home,Away,Team1 ID\n\n \t\n1,007,Ash\n,,,,\n2,8, ,Birch,12.0,surplus\n",
    )
    expected = [
        ("1", "007", "Ash", None, None),
        (None,) * 5,
        ("2", "8", " ", "Birch", 12),
    ]
    matchups = read_matchups(spark, path)
    assert matchups.columns == [
        "ID",
        "match_id",
        "team1",
        "team2",
        "team1_id",
        "GameID",
        "Home",
        "Away",
        "Team1 ID",
    ]
    assert_rows(matchups.select(*matchups.columns[:5]), expected)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    special_chars = '",\\\n\r \t\0#\ufeff\U0001f985'
    names = [
        None,
        "NA",
        "null",
        "x" * 100_000,
        *map("".join, itertools.product(special_chars, repeat=3)),
        *special_chars,
    ]
    write_csv(
        spark.createDataFrame(pa.table({"Team1": names, "Team2": names})),
        tmp_path / "files",
    )
    assert_rows(
        read_matchups(spark, tmp_path / "files"), zip(names, names, strict=True)
    )


def test_conform_games_handles_typed_columns(spark):
    schema = "HomeTeam INT, AwayTeam STRING, HomePts INT, AwayPts DOUBLE, HomeID DOUBLE, AwayID DOUBLE"
    games = conform_games(
        create_small_df(spark, [(7, "", 3, float("nan"), 12.0, 12.5)], schema)
    )
    assert_rows(
        games.drop("AwayPts"),
        [("7", None, 3.0, None, 12, None, 7, None, 3, 12.0, 12.5)],
    )


def test_missing_column_error_lists_column_aliases_and_headers(spark, tmp_path):
    with pytest.raises(
        MissingColumnError, match=r"Train.csv.*away_score.*awaypts, away_pts.*'HomePts'"
    ):
        read_games(spark, write_csv_file(tmp_path, "HomeTeam,AwayTeam,HomePts\n"))
    with pytest.raises(MissingColumnError, match="home_team"):
        read_games(spark, write_csv_file(tmp_path, "", "Empty.csv"))
    with pytest.raises(MissingColumnError, match="team2, teamb, away, team_b"):
        conform_matchups(create_small_df(spark, [], "TeamA STRING"))


def test_missing_files_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="results file .*Train.csv"):
        read_games(spark, tmp_path / "Train.csv")
    with pytest.raises(
        FileNotFoundError, match="Derbies.csv, Test.csv, Predictions.csv"
    ):
        find_matchup_file(spark, tmp_path)


def test_explicit_matchup_file_overrides_default_search_order(spark, tmp_path):
    for filename in ("Predictions.csv", "Test.csv"):
        write_csv_file(tmp_path, "", filename)
    assert find_matchup_file(spark, tmp_path) == f"{tmp_path}/Test.csv"
    assert find_matchup_file(spark, tmp_path, "Cup.csv") == f"{tmp_path}/Cup.csv"


def test_rejects_directory_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "Team1,Team2\nAsh,Birch\n", "a.csv")
    write_csv_file(tmp_path, "Team2,Team1\nAsh,Birch\n", "b.csv")
    with pytest.raises(SparkRuntimeException, match="another header"):
        read_matchups(spark, tmp_path).collect()


def test_file_order_determines_team_name_without_game_ids(spark, tmp_path):
    header = "HomeID,HomeTeam,HomePts,AwayID,AwayTeam,AwayPts\n"
    write_csv_file(
        tmp_path,
        f"{header}2,Birch,1,1,As a guest,0\n1,Was first,1,2,Birch,0\n",
        "2022.csv",
    )
    write_csv_file(tmp_path, header + "1,Came later,1,2,Birch,0\n" * 40, "2023.csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        games = read_games(spark, tmp_path)
        assert games.rdd.getNumPartitions() > 2
        teams = team_aggregates(games).select("team_id", "team", "games_played")
        assert_rows(teams, [(1, "Was first", 42), (2, "Birch", 42)])


def test_non_numeric_game_ids_are_preserved_and_sort_last(spark, tmp_path):
    rows = [
        "G-1,1,Lettered",
        "101,1,Second",
        "100,1,First",
        ",1,Blank",
        "G-9,3,Earlier",
        "G-2,3,Also later",
    ]
    text = "GameID,HomeID,HomeTeam,HomePts,AwayID,AwayTeam,AwayPts\n" + "".join(
        f"{row},forfeit,2,B,\n" for row in rows
    )
    games = read_games(spark, write_csv_file(tmp_path, text))
    assert_rows(
        games.filter("home_id = 3").select("GameID", "HomePts"),
        [("G-9", "forfeit"), ("G-2", "forfeit")],
    )
    assert_rows(
        team_aggregates(games).select("team_id", "team"),
        [(1, "First"), (2, "B"), (3, "Earlier")],
    )
    canonical_header_games = read_games(
        spark, write_csv_file(tmp_path, text.replace("GameID", "game_id"), "Twin.csv")
    )
    assert canonical_header_games.select("game_id", "game_id_text").first() == (
        None,
        "G-1",
    )


def test_reads_mixed_line_endings(spark, tmp_path, any_split_size):
    text = (
        " \t\n" * 9
        + 'Team1,"The\nnote",Team2\r\nA,,B\r\nA,"x\r\n\n \ny",B\nA,,B\rA,,B\r\nA,,B'
    )
    expected = [("A", None, "B")] * 4 + [("A", "x\r\n\n \ny", "B")]
    assert_rows(read_matchups(spark, write_csv_file(tmp_path, text)), expected)


def test_reads_long_multiline_header(spark, tmp_path):
    column_name = "line\n\n" * 300
    matchups = read_matchups(
        spark,
        write_csv_file(tmp_path, "\n" * 200 + f'"{column_name}",Team1,Team2\n,A,B\n'),
    )
    assert matchups.columns == [column_name, "team1", "team2"] and matchups.count() == 1


def test_reads_quoted_multiline_fields_across_input_splits(spark, tmp_path):
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    remarks = [
        "".join(rng.choices('",\n\r aé', k=rng.choice([1, 5, 30, 900])))
        for _ in range(60)
    ]
    buffer.write("HomeTeam,AwayTeam,HomePts,AwayPts,Remarks\n")
    for i, remark in enumerate(remarks):
        buffer.write('9" Nails,')
        csv.writer(buffer).writerow(["Ash, Birch", i, 0, remark])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        games = read_games(spark, write_csv_file(tmp_path, buffer.getvalue()))
    assert games.rdd.getNumPartitions() > 20
    sorted_rows = (
        games.orderBy("entry_order")
        .select("home_team", "away_team", "home_score", "remarks")
        .collect()
    )
    assert sorted_rows == [
        ('9" Nails', "Ash, Birch", i, remark) for i, remark in enumerate(remarks)
    ]


def test_store_overwrites_only_existing_tables(spark, tmp_path):
    unrelated_file = write_csv_file(tmp_path, "keep me", "notes.txt")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            store(spark.range(1), path)
    assert unrelated_file.read_text() == "keep me"
    store(spark.range(5), tmp_path / "table")
    assert_rows(store(spark.range(1), tmp_path / "table"), [(0,)])


def test_append_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id BIGINT")
    assert_rows(table.read(), [])
    for _ in range(2):
        table.write(spark.range(2), 0)
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "batch=1"))
    assert_rows(table.read(), [(0,), (1,)])


def test_upserts_and_deletes_across_compaction(spark, tmp_path):
    schema = "id BIGINT, amount BIGINT"
    table = UpsertTable(spark, tmp_path, schema, "id", keep="amount != 0", fold_every=3)
    table.create(create_small_df(spark, [(1, 10), (2, 20), (3, 30), (5, 50)], schema))
    table.create(create_small_df(spark, [(9, 90)], schema))
    for batch_id, changes in enumerate(
        [[(1, 11), (4, 40)], [(2, 0), (1, 12)], [(3, 0)], [(2, 5)]], 1
    ):
        for _ in range(2):
            table.upsert(create_small_df(spark, changes, schema), batch_id)
    assert_rows(table.read(), [(1, 12), (2, 5), (4, 40), (5, 50)])
    assert_rows(table.read(as_of=2), [(1, 12), (3, 30), (4, 40), (5, 50)])
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {"start/batch=0", "folded/batch=3", "changes/batch=4"}


def test_compaction_rewrites_only_merged_batches(spark, tmp_path):
    schema = "id BIGINT, amount BIGINT"
    table = UpsertTable(spark, tmp_path, schema, "id", fold_every=1)
    for batch_id in range(7):
        table.upsert(
            create_small_df(spark, [(batch_id, 0), (99, batch_id)], schema), batch_id
        )
    assert_rows(
        spark.read.parquet(str(tmp_path / "folded/batch=6")), [(5, 0), (6, 0), (99, 6)]
    )
    assert_rows(table.read(), [*((batch_id, 0) for batch_id in range(7)), (99, 6)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=6",
    }


def test_league_forecast_writes_outputs_and_failure_reasons(spark, tables, tmp_path):
    leagues.forecast_league_folders(spark, tables, str(tmp_path))
    assert_rows(
        leagues.read_league(spark, tmp_path / "predictions", 3),
        [(3, 1, None, "Ash", "Birch", "Ash", 0, 0)],
    )
    # League 1 has team IDs -3, 12, 120 and 2**53 + 1, plus teams with a missing ID.
    assert_rows(
        leagues.read_league(spark, tmp_path / "rankings", 1).select("Rank"),
        [(1,), (2,), (3,), (4,), (5,)],
    )
    reasons = {
        row.league_id: row.reason
        for row in spark.read.parquet(str(tmp_path / "folders")).collect()
    }
    assert reasons[1] is None
    assert reasons[5].endswith(
        'accepted headers: team1, teama, home, team_a; headers found: ["Team 1","Team2"]'
    )
    assert reasons[7].endswith(
        "accepted file names: Derbies.csv, Test.csv, Predictions.csv"
    )
