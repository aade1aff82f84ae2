"""Team rankings with unique, consecutive ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, min_by

from matchrank.functions.numbers import comparable
from matchrank.scaling.ordering import number_rows


def rank_teams(
    stats: DataFrame, rating_col: str = "rating_shrunk", scope: Sequence[str] = ()
) -> DataFrame:
    """Rank teams by ``rating_col`` descending, returning ``Rank``, ``team_id``, ``Team`` and ``Rating``.

    Ties are broken by name, then by id. Nulls sort last.
    """
    teams = stats.select(
        *scope, "team_id", col("team").alias("Team"), col(rating_col).alias("Rating")
    )
    sort_keys = [
        comparable("Rating").desc_nulls_last(),
        asc_nulls_last("Team"),
        asc_nulls_last("team_id"),
    ]
    return number_rows(teams, "Rank", sort_keys, scope).select(
        *scope, "Rank", "team_id", "Team", "Rating"
    )


def rank_by_columns(
    stats: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Rank teams by each of ``columns`` in a single sort, identifying each ranking in ``label_col``."""
    return rank_teams(
        stats.unpivot(["team_id", "team"], list(columns), label_col, "value"),
        "value",
        [label_col],
    )


def add_rank(
    teams: DataFrame, rating_col: str, rank_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each team's rank by ``rating_col`` as ``rank_col``, breaking ties by ascending id."""
    return number_rows(
        teams, rank_col, [comparable(rating_col).desc_nulls_last(), "team_id"], scope
    )


def compare_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each name's rank change between two materialized rankings. Duplicate names use their best rank."""

    def deduplicate_by_name(rankings: DataFrame, suffix: str) -> DataFrame:
        aggregates = F.min("Rank").alias(f"rank_{suffix}"), min_by(
            "Rating", "Rank"
        ).alias(f"rating_{suffix}")
        return rankings.groupBy(col("Team").alias("team")).agg(*aggregates)

    joined = deduplicate_by_name(before, "before").join(
        deduplicate_by_name(after, "after"), "team"
    )
    return joined.withColumn("places_gained", col("rank_before") - col("rank_after"))
