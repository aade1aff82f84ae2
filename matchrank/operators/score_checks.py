"""Outlier detection for numeric scores. A single implausible score can dominate a team's mean margin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, when

from matchrank.operators.sides import explode_sides
from matchrank.operators.validation import with_scores
from matchrank.scaling.joins import lookup
from matchrank.scaling.ordering import exact_median
from matchrank.scaling.scratch import materialize


def find_score_outliers(results: DataFrame, max_median_ratio: float = 3.0) -> DataFrame:
    """Return one row per score that is negative or exceeds ``max_median_ratio`` times the median score.

    Each row includes the scoring team's average margin, both with and without games that contain an outlier.
    ``results`` is not deduplicated. Sides with a null team id get null margins.
    """
    sides = explode_sides(
        with_scores(results),
        "game_id",
        team_id=("home_id", "away_id"),
        score_text=("home_pts", "away_pts"),
        score=("home_score", "away_score"),
        conceded=("away_score", "home_score"),
    )
    median = lit(exact_median(sides, "score")).cast("double")

    def outlier_reason(score_col: str) -> Column:
        is_too_high = (median > 0) & (col(score_col) > max_median_ratio * median)
        return when(col(score_col) < 0, "negative").when(is_too_high, "too_high")

    def mean_margin(filter_clause: str) -> Column:
        points_for, points_against = (
            f"sum(ifnull({score_col}, 0D)) {filter_clause}"
            for score_col in ("score", "conceded")
        )
        return expr(
            f"try_divide({points_for} - {points_against}, count(*) {filter_clause})"
        )

    affected_teams = materialize(
        sides.filter("team_id IS NOT NULL")
        .withColumn(
            "is_sound",
            coalesce(outlier_reason("score"), outlier_reason("conceded")).isNull(),
        )
        .groupBy("team_id")
        .agg(
            mean_margin("").alias("avg_margin"),
            mean_margin("FILTER (WHERE is_sound)").alias("avg_margin_without"),
            bool_and("is_sound").alias("is_sound"),
        )
        .filter("NOT is_sound")
        .drop("is_sound")
    )
    checked_scores = sides.drop("conceded").withColumns(
        {"reason": outlier_reason("score"), "median_score": median}
    )
    return lookup(
        checked_scores.filter("reason IS NOT NULL"), affected_teams, ["team_id"]
    )
