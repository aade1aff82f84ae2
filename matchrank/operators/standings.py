"""League standings and summaries by season, month and conference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    trunc,
    when,
    xxhash64,
    year,
)

from matchrank.functions.calendar import month_of
from matchrank.functions.numbers import comparable
from matchrank.operators.features import with_baseline_differences
from matchrank.operators.months import carry_forward, months_of_play, running_ratings
from matchrank.operators.pairings import unordered_pair
from matchrank.operators.ranking import add_rank
from matchrank.operators.ratings import rate_teams
from matchrank.operators.sides import explode_sides
from matchrank.options import DEFAULT_RATINGS
from matchrank.scaling.ordering import number_rows

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def season_rankings(games: DataFrame) -> DataFrame:
    """Rate and rank teams per calendar year of materialized clean games, adding the previous year's rank."""
    rated = rate_teams(
        games.withColumn("season", year("played_on")), DEFAULT_RATINGS, ["season"]
    )
    teams = rated.select("season", "team_id", "games_played", *DEFAULT_RATINGS)
    # Each team's window partition holds only one row per season.
    previous_season_window = (
        Window.partitionBy("team_id").orderBy("season").rangeBetween(-1, -1)
    )
    ranked = add_rank(teams, "rating_sos", "season_rank", ["season"])
    return ranked.withColumn(
        "previous_rank", F.max("season_rank").over(previous_season_window)
    )


def monthly_rankings(games: DataFrame) -> DataFrame:
    """Compute month-end rankings from materialized clean games, forward-filling the ratings of inactive teams."""
    teams = carry_forward(running_ratings(games), months_of_play(games))
    monthly_ratings = teams.select(
        "month_start", "team_id", "games_played", "rating_shrunk"
    )
    # Each team's window partition holds only one row per month.
    previous_rank = lag("month_rank").over(
        Window.partitionBy("team_id").orderBy("month_start")
    )
    ranked = add_rank(monthly_ratings, "rating_shrunk", "month_rank", ["month_start"])
    return ranked.withColumn("places_gained", previous_rank - col("month_rank"))


def home_advantage(games: DataFrame) -> DataFrame:
    """Roll up home margin and win rate in clean games by season and conference, by season, and overall."""
    return (
        games.selectExpr(
            "year(played_on) AS season",
            "home_conf AS conference",
            "home_score - away_score AS margin",
        )
        .rollup("season", "conference")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'conference' WHEN 1 THEN 'season' ELSE 'all' END AS grain"
            ),
            F.expr("count(*) AS games_played"),
            F.expr("avg(margin) AS avg_margin"),
            F.expr("avg(if(margin > 0, 1D, 0D)) AS home_win_pct"),
            F.expr("stddev_samp(margin) / sqrt(count(*)) AS margin_stderr"),
        )
        .select(
            "grain",
            "season",
            "conference",
            "games_played",
            "avg_margin",
            "home_win_pct",
            "margin_stderr",
        )
    )


def conference_strength(games: DataFrame) -> DataFrame:
    """Aggregate clean games into each conference's record against every other conference it played."""
    sides = explode_sides(
        games.filter("home_conf != away_conf"),
        conference=("home_conf", "away_conf"),
        opponent_conference=("away_conf", "home_conf"),
        margin=("home_score - away_score", "away_score - home_score"),
    )
    return sides.groupBy("conference", "opponent_conference").agg(
        F.expr("count(*) AS games_played"),
        F.expr("count_if(margin > 0) AS wins"),
        F.expr("count_if(margin = 0) AS draws"),
        F.expr("avg(margin) AS avg_margin"),
    )


def projected_standings(
    matchups: DataFrame, stats: DataFrame, rating_col: str = "rating_shrunk"
) -> DataFrame:
    """Project conference standings, assuming every matchup ends as the baseline predicts."""
    sides = explode_sides(
        with_baseline_differences(matchups, stats, {"predicted": rating_col}),
        team_id=("team1_id", "team2_id"),
        conference=("team1_conf", "team2_conf"),
        is_win=("predicted >= 0", "predicted < 0"),
    )
    teams = fixture_totals(sides, predicted_wins="int(is_win)")
    win_pct = "(coalesce(wins, 0) + predicted_wins) / (coalesce(games_played, 0) + fixtures) AS projected_win_pct"
    records = stats.select("team_id", "wins", "games_played")
    projected = teams.join(records, "team_id", "left").selectExpr(
        *teams.columns, win_pct
    )
    return number_rows(
        projected, "place", [desc("projected_win_pct"), "team_id"], ["conference"]
    )


def fixture_totals(sides: DataFrame, **sum_exprs: str) -> DataFrame:
    """Aggregate matchup sides by team id: most frequent ``conference``, fixture count and sums of ``sum_exprs``."""
    sum_exprs = {"fixtures": "1", **sum_exprs}
    return (
        sides.filter("team_id IS NOT NULL")
        .groupBy("team_id", "conference")
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()])
        .groupBy("team_id")
        .agg(
            F.expr(
                "min(struct(conference IS NULL, -fixtures, conference)).conference AS conference"
            ),
            *[F.sum(name).alias(name) for name in sum_exprs],
        )
    )


def schedule_coverage(games: DataFrame) -> DataFrame:
    """Count clean games and estimate distinct teams and pairings per month, per season and overall.

    HyperLogLog sketches are built once per month, then merged for the coarser grains.
    """
    pairing_hash = xxhash64(*unordered_pair("home_id", "away_id"))
    monthly_sketches = games.groupBy(
        trunc("played_on", "year").alias("season"), month_of("played_on").alias("month")
    ).agg(
        count("*").alias("games"),
        hll_union(
            *[hll_sketch_agg(id_col, _SKETCH_BITS) for id_col in ("home_id", "away_id")]
        ).alias("teams"),
        hll_sketch_agg(pairing_hash, _SKETCH_BITS).alias("pairings"),
    )
    periods = monthly_sketches.rollup("season", "month").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'season' ELSE 'all' END AS grain"
        ),
        F.sum("games").alias("games_played"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("teams", "pairings")
        ],
    )
    return periods.selectExpr(
        "grain",
        "coalesce(month, season) AS period_start",
        "games_played",
        "teams",
        "pairings",
    )


def with_percentile(teams: DataFrame, rating_col: str) -> DataFrame:
    """Add the approximate percentage of the materialized ``teams`` rated at or below each team, without a sort."""
    probabilities = [percent / 100 for percent in range(1, 101)]
    rated = teams.withColumn("_rating", comparable(rating_col))
    quantiles = lit(rated.approxQuantile("_rating", probabilities, 1e-4)).cast(
        "array<double>"
    )
    percentile = array_size(
        F.filter(quantiles, lambda quantile: quantile <= col("_rating"))
    )
    return rated.withColumn(
        "percentile", when(col("_rating").isNotNull(), percentile)
    ).drop("_rating")
