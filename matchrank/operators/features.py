"""Rating lookups and features for both sides of a game or matchup.

The two models intentionally handle unknown teams differently. The baseline defaults that side's rating to 0
and keeps the other side's rating. The learned model sets the whole difference to 0.

If matchups have already been through a lookup join, ``base`` is the pre-join table used to detect hot keys.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StringType

from matchrank.functions.numbers import null_as_zero
from matchrank.functions.text import strip
from matchrank.operators.sides import join_teams_to_games, join_teams_to_matchups
from matchrank.scaling.joins import lookup

GAME_SIDES = ("home", "away")
MATCHUP_SIDES = ("team1", "team2")


def baseline_difference(rating_col: str, sides: Sequence[str]) -> Column:
    """Return the first side's joined rating minus the second's, defaulting an unknown team's rating to 0."""
    first_col, second_col = (f"{side}_{rating_col}" for side in sides)
    return expr(f"coalesce({first_col}, 0D) - coalesce({second_col}, 0D)")


def model_difference(rating_col: str, sides: Sequence[str]) -> Column:
    """Return the first side's joined rating minus the second's, or 0 if either team is unknown."""
    first_col, second_col = (f"{side}_{rating_col}" for side in sides)
    return expr(f"coalesce({first_col} - {second_col}, 0D)")


def home_margin() -> Column:
    """Return the home score minus the away score, the training label for every model."""
    return expr("home_score - away_score")


def join_stats_by_name(
    matchups: DataFrame,
    stats: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    trim: bool = True,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``columns`` of ``stats`` to each side on team name, as ``team1_*`` and ``team2_*``.

    Names are trimmed only in ``matchups``, never in ``stats``. Duplicate names resolve to the highest team id.
    """
    max_id_row = F.max(
        struct("team_id", *[name for name in columns if name != "team_id"])
    )
    deduplicated_df = (
        stats.filter("team IS NOT NULL")
        .groupBy(*scope, "team")
        .agg(max_id_row.alias("chosen"))
    )
    join_keys = {
        f"{side}_": [*scope, strip(col(side)) if trim else side]
        for side in MATCHUP_SIDES
    }
    lookup_df = deduplicated_df.select(
        *scope, "team", *[f"chosen.{name}" for name in columns]
    )
    return lookup(matchups, lookup_df, [*scope, "team"], join_keys, base=base)


def join_stats_for_model(
    matchups: DataFrame,
    stats: DataFrame,
    columns: Sequence[str],
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``columns`` to both sides: on id if teams and matchups both have ids, otherwise on untrimmed name."""
    teams_have_ids = not isinstance(stats.schema["team_id"].dataType, StringType)
    if teams_have_ids and {"team1_id", "team2_id"} <= set(matchups.columns):
        return join_teams_to_matchups(matchups, stats.select("team_id", *columns), base)
    return join_stats_by_name(matchups, stats, columns, trim=False, base=base)


def lookup_ratings(
    matchups: DataFrame,
    stats: DataFrame,
    rating_col: str = "rating_shrunk",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``team1_rating`` and ``team2_rating`` using the baseline lookup: join on trimmed name, default to 0."""
    joined_df = join_stats_by_name(
        matchups, stats.withColumn("rating", col(rating_col)), ["rating"], scope
    )
    return joined_df.withColumns(
        {f"{side}_rating": null_as_zero(f"{side}_rating") for side in MATCHUP_SIDES}
    )


def with_baseline_differences(
    matchups: DataFrame,
    stats: DataFrame,
    columns: Mapping[str, str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add :func:`baseline_difference` columns in one lookup; ``columns`` maps output names to rating columns."""
    if not columns:
        return matchups
    joined_df = join_stats_by_name(
        matchups, _with_rating_aliases(stats, columns), list(columns), scope
    )
    return _replace_with_differences(joined_df, columns, baseline_difference)


def with_model_differences(
    matchups: DataFrame,
    stats: DataFrame,
    columns: Mapping[str, str],
    base: DataFrame | None = None,
) -> DataFrame:
    """Add :func:`model_difference` columns in one lookup; ``columns`` maps output names to rating columns."""
    if not columns:
        return matchups
    joined_df = join_stats_for_model(
        matchups, _with_rating_aliases(stats, columns), list(columns), base
    )
    return _replace_with_differences(joined_df, columns, model_difference)


def matchup_features(
    matchups: DataFrame,
    stats: DataFrame,
    rating_col: str = "rating_shrunk",
    base: DataFrame | None = None,
) -> DataFrame:
    """Add the learned model's ``rating_diff`` feature to each matchup."""
    return with_model_differences(matchups, stats, {"rating_diff": rating_col}, base)


def training_features(
    games: DataFrame,
    stats: DataFrame,
    rating_col: str = "rating_shrunk",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the learned model's ``rating_diff`` feature and ``margin`` label to each game."""
    joined_df = join_teams_to_games(
        games, stats.select(*scope, "team_id", rating_col), scope
    )
    features = {
        "rating_diff": model_difference(rating_col, GAME_SIDES),
        "margin": home_margin(),
    }
    return joined_df.withColumns(features).drop(
        *[f"{side}_{rating_col}" for side in GAME_SIDES]
    )


def _with_rating_aliases(stats: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return stats.withColumns(
        {name: col(rating_col) for name, rating_col in columns.items()}
    )


def _replace_with_differences(
    joined_df: DataFrame,
    names: Collection[str],
    difference_fn: Callable[[str, Sequence[str]], Column],
) -> DataFrame:
    side_cols = [f"{side}_{name}" for side in MATCHUP_SIDES for name in names]
    return joined_df.withColumns(
        {name: difference_fn(name, MATCHUP_SIDES) for name in names}
    ).drop(*side_cols)
