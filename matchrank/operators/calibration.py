"""Calibration of pregame rating differences against results. Input comes from :func:`pregame.pregame_ratings`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from matchrank.functions.numbers import comparable
from matchrank.scaling.ordering import top_rows

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def margin_calibration(
    pregame: DataFrame, bin_width: int = 2, max_abs_diff: int = 40
) -> DataFrame:
    """Compare predicted and actual margins in rating-difference bins of ``bin_width`` points."""
    clipped_diff = greatest(
        least(comparable("rating_diff"), lit(max_abs_diff)), lit(-max_abs_diff)
    )
    return pregame.groupBy(
        (floor(clipped_diff / bin_width) * bin_width).cast("int").alias("band_from")
    ).agg(
        expr("count(*) AS games_played"),
        expr("avg(rating_diff) AS avg_predicted"),
        expr("avg(margin) AS avg_actual"),
        expr("avg(abs(margin - rating_diff)) AS mae"),
        expr("avg(if(margin > 0, 1D, 0D)) AS home_win_pct"),
    )


def error_quantiles(
    pregame: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return approximate quantiles of the actual margin minus the rating difference, per season."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        expr("margin - rating_diff"), fractions, _QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
        "pct", "error_value"
    )
    return (
        pregame.groupBy(year("played_on").alias("season"))
        .agg(count("*").alias("games_played"), quantiles.alias("quantiles"))
        .select("season", "games_played", by_percentile)
        .select("season", "pct", "games_played", "error_value")
    )


def biggest_upsets(pregame: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each season's ``top_n`` upsets, ranked by how far the winner was rated below the loser."""
    upsets = (
        pregame.filter("margin != 0")
        .selectExpr(
            "year(played_on) AS season",
            "game_id",
            "if(margin > 0, home_id, away_id) AS winner_id",
            "if(margin > 0, away_id, home_id) AS loser_id",
            "if(margin > 0, -rating_diff, rating_diff) AS rating_gap",
            "abs(margin) AS won_by",
        )
        .filter(comparable("rating_gap") > 0)
    )
    top_upsets = top_rows(
        upsets, top_n, "place", [comparable("rating_gap").desc(), "game_id"], ["season"]
    )
    return top_upsets.select("season", "place", *upsets.columns[1:])
