"""Head-to-head and common-opponent statistics for the two teams in a matchup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, greatest, least

from matchrank.operators.sides import game_sides
from matchrank.scaling.joins import fits_broadcast, join_many_to_many, lookup
from matchrank.scaling.scratch import materialize

PAIR_KEYS = ("low_id", "high_id")


def unordered_pair(first_col: str, second_col: str) -> list[Column]:
    """Sort two team ids into the order-independent key :data:`PAIR_KEYS`.

    If one id is null, both keys take the other id, so the pair matches no clean game.
    """
    return [
        least(first_col, second_col).alias("low_id"),
        greatest(first_col, second_col).alias("high_id"),
    ]


def head_to_head(matchups: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each matchup's head-to-head record in clean games, from team 1's perspective."""
    margin = expr(
        "if(home_id < away_id, home_score - away_score, away_score - home_score) AS margin"
    )
    records = (
        games.select(
            *unordered_pair("home_id", "away_id"), "played_on", "game_id", margin
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("count(*) AS meetings"),
            expr("count_if(margin > 0) AS low_wins"),
            expr("count_if(margin < 0) AS high_wins"),
            expr("avg(margin) AS low_margin"),
            expr("max(struct(played_on, game_id, margin)) AS latest"),
        )
    )
    pairs = matchups.select(
        "match_id",
        *unordered_pair("team1_id", "team2_id"),
        expr("team1_id < team2_id AS low")
    )
    return lookup(pairs, materialize(records), PAIR_KEYS).selectExpr(
        "match_id",
        "coalesce(meetings, 0) AS meetings",
        "coalesce(if(low, low_wins, high_wins), 0) AS team1_wins",
        "coalesce(if(low, high_wins, low_wins), 0) AS team2_wins",
        "coalesce(meetings - low_wins - high_wins, 0) AS draws",
        "if(low, low_margin, 0 - low_margin) AS avg_margin",
        "latest.played_on AS last_played_on",
        "if(low, latest.margin, 0 - latest.margin) AS last_margin",
    )


def common_opponents(matchups: DataFrame, games: DataFrame) -> DataFrame:
    """Count each matchup's common opponents in clean games and compute both teams' mean margins against them.

    Each distinct pair is expanded to the opponents of its lower-degree team, which are then looked up
    in the other team's records. This avoids expanding a high-degree team's opponents for every
    matchup it is in, and never joins two teams just because they share an opponent.
    """
    records = materialize(
        game_sides(games)
        .groupBy("team_id", "opponent_id")
        .agg(avg("margin").alias("margin"))
    )
    degrees = materialize(records.groupBy("team_id").agg(count("*").alias("degree")))
    keyed_matchups = matchups.select(
        "match_id", "team1_id", *unordered_pair("team1_id", "team2_id")
    )
    pairs = keyed_matchups.filter("low_id < high_id").select(*PAIR_KEYS).distinct()
    oriented_pairs = materialize(
        lookup(
            pairs,
            degrees,
            ["team_id"],
            {"low_": ["low_id"], "high_": ["high_id"]},
            how="inner",
        ).selectExpr(
            "if(low_degree <= high_degree, low_id, high_id) AS team_id",
            "if(low_degree <= high_degree, high_id, low_id) AS rival_id",
        )
    )
    candidates = join_many_to_many(records, oriented_pairs, ["team_id"])
    if not fits_broadcast(records):
        # Hot key detection for the next join scans its input a second time.
        candidates = materialize(candidates)
    probe_keys = {"rival_": ["rival_id", "opponent_id"]}
    common_stats = (
        lookup(candidates, records, ["team_id", "opponent_id"], probe_keys, how="inner")
        .groupBy("team_id", "rival_id")
        .agg(
            count("*").alias("shared"),
            avg("margin").alias("own"),
            avg("rival_margin").alias("rival"),
        )
        .select(
            *unordered_pair("team_id", "rival_id"), "team_id", "shared", "own", "rival"
        )
    )
    return lookup(keyed_matchups, materialize(common_stats), PAIR_KEYS).selectExpr(
        "match_id",
        "coalesce(shared, 0) AS common_opponents",
        "if(team1_id = team_id, own, rival) AS team1_margin",
        "if(team1_id = team_id, rival, own) AS team2_margin",
    )
