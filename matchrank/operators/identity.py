"""Detect team id and name mismatches, which cause incorrect matches in the baseline's name-based lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from matchrank.functions.text import caseless_key, strip
from matchrank.operators.features import MATCHUP_SIDES, join_stats_by_name
from matchrank.operators.sides import join_teams_to_matchups, explode_sides
from matchrank.operators.teams import display_name, aggregate_name_variants
from matchrank.scaling.joins import lookup, materialize_if_large
from matchrank.scaling.scratch import materialize, materialize_all


def identity_conflicts(games: DataFrame) -> DataFrame:
    """Return every (id, name) pair where the id has multiple names or the name has multiple ids."""
    name_variants = materialize(
        aggregate_name_variants(games)
        .filter("team_id IS NOT NULL")
        .select("team_id", "team", "is_away", "games_played", "first_entry")
    )
    pairs = materialize(
        name_variants.filter("team IS NOT NULL")
        .groupBy("team_id", "team")
        .agg(
            F.sum("games_played").alias("appearances"),
            F.min("first_entry").alias("first_game_id"),
        )
    )
    display_names = name_variants.groupBy("team_id").agg(
        display_name().alias("display_name")
    )
    # Only the few ambiguous ids and names have to be looked up; all others have a count of 1.
    with_counts = pairs
    for key, count_col in (("team_id", "names_of_id"), ("team", "ids_of_name")):
        ambiguous = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(f"{count_col} > 1")
        )
        with_counts = lookup(with_counts, materialize_if_large(ambiguous), [key])
    conflicts = with_counts.filter("names_of_id IS NOT NULL OR ids_of_name IS NOT NULL")
    return lookup(conflicts, display_names, ["team_id"]).selectExpr(
        "team_id",
        "team",
        "coalesce(names_of_id, 1) AS names_of_id",
        "coalesce(ids_of_name, 1) AS ids_of_name",
        "appearances",
        "first_game_id",
        "team <=> display_name AS is_display_name",
    )


def matchup_coverage(matchups: DataFrame, stats: DataFrame) -> DataFrame:
    """Report whether the id and name of each matchup side resolve to the same known team."""
    teams = materialize(stats.filter("team_id IS NOT NULL").select("team_id", "team"))
    joined_by_id = join_teams_to_matchups(
        matchups, teams.selectExpr("team_id", "true AS is_known")
    )
    sides = explode_sides(
        join_stats_by_name(joined_by_id, teams, ["team_id"], base=matchups),
        "match_id",
        side_no=("1", "2"),
        team_id=("team1_id", "team2_id"),
        id_by_name=("team1_team_id", "team2_team_id"),
        is_known=("team1_is_known", "team2_is_known"),
    )
    verdict_expr = """CASE
        WHEN is_known AND id_by_name = team_id THEN 'agree'
        WHEN is_known AND id_by_name IS NOT NULL THEN 'differ'
        WHEN is_known THEN 'id_only'
        WHEN id_by_name IS NOT NULL THEN 'name_only'
        ELSE 'unknown' END AS verdict"""
    return sides.selectExpr(
        "match_id", "side_no", "team_id", "id_by_name", verdict_expr
    )


def suggest_team_ids(matchups: DataFrame, stats: DataFrame) -> DataFrame:
    """Suggest a team for each side whose name the baseline cannot match.

    ``candidates`` counts the teams with the same name, ignoring case, padding and Unicode form.
    The side's own id is suggested if it is a candidate, otherwise the highest candidate id.
    """
    name_key = caseless_key(col("team")).alias("key")
    teams = materialize(
        stats.filter("team_id IS NOT NULL AND team IS NOT NULL").select(
            "team_id", "team", name_key
        )
    )
    keyed_teams = teams.filter("key IS NOT NULL")
    team_struct = struct("team_id", "team")
    known_names, candidates = materialize_all(
        teams.selectExpr("team AS name", "true AS is_found").distinct(),
        keyed_teams.groupBy("key").agg(
            count("*").alias("candidates"), F.max(team_struct).alias("highest")
        ),
    )
    sides = explode_sides(
        matchups,
        "match_id",
        side_no=("1", "2"),
        team_id=("team1_id", "team2_id"),
        team=MATCHUP_SIDES,
    )
    unmatched = lookup(sides, known_names, ["name"], {"": [strip(col("team"))]}).filter(
        "is_found IS NULL"
    )
    unmatched = materialize(
        unmatched.select("match_id", "side_no", "team_id", "team", name_key)
    )
    by_id = keyed_teams.select("key", "team_id", team_struct.alias("own"))
    return lookup(
        lookup(unmatched, candidates, ["key"]),
        by_id,
        ["key", "team_id"],
        base=unmatched,
    ).selectExpr(
        *unmatched.columns[:-1],
        "ifnull(candidates, 0) AS candidates",
        "ifnull(own, highest).team_id AS suggested_id",
        "ifnull(own, highest).team AS suggested_team",
    )
