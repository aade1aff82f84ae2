"""Ridge regression from sufficient statistics.

The fit minimises the sum of squared errors plus ``penalty`` times the squared slopes. Features are not
scaled and the intercept is not penalised. Only means and co-moments are required, so fitting takes a
single pass of partial aggregation, either per group or over the whole table.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchrank.functions.numbers import sql_double
from matchrank.operators.features import GAME_SIDES, home_margin, model_difference
from matchrank.operators.sides import join_teams_to_games, team_key
from matchrank.options import RIDGE_PENALTY
from matchrank.scaling.block_graph import Arrays, BlockGraph, Edges
from matchrank.scaling.graph import EDGE
from matchrank.scaling.joins import Salting, fits_broadcast, lookup
from matchrank.sources.tables import create_small_df

FIT_SCHEMA = "games_used BIGINT, games_skipped BIGINT, slope DOUBLE, intercept DOUBLE, rmse DOUBLE, r2 DOUBLE"

_MOMENTS_TYPE = "STRUCT<all_rows BIGINT, n BIGINT, mean_x DOUBLE, mean_y DOUBLE, sxx DOUBLE, sxy DOUBLE, syy DOUBLE>"


class NoTrainingGamesError(ValueError):
    """Raised when a trained model is required but no game has both scores."""


@dataclass(frozen=True)
class RidgeFit:
    """A regression of margin on rating difference. Coefficients and in-sample metrics are None without training games."""

    games_used: int
    games_skipped: int
    slope: float | None
    intercept: float | None
    rmse: float | None
    r2: float | None

    def predict(self, rating_diff: Column) -> Column:
        """Predict the first side's margin. The intercept represents home advantage and is credited to that side."""
        if self.games_used == 0:
            raise NoTrainingGamesError(
                f"none of the {self.games_skipped} games has both scores to fit on"
            )
        return self.intercept + self.slope * rating_diff


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with multiple features."""

    coefficients: Mapping[str, float]
    intercept: float

    def predict(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = [
            f"{sql_double(weight)} * {name}"
            for name, weight in self.coefficients.items()
        ]
        return expr(" + ".join([sql_double(self.intercept), *terms]))

    def terms(self) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs, with the intercept last."""
        return [*self.coefficients.items(), ("intercept", self.intercept)]


def moments(x: str, y: str) -> Column:
    """Aggregate the sufficient statistics for regressing SQL expression ``y`` on ``x``, over rows with non-null ``y``."""
    # Merging partial means introduces rounding error, which must not be mistaken for variance in a constant label.
    return expr(f"""struct(
            count(*) AS all_rows, count({y}) AS n, regr_avgx({y}, {x}) AS mean_x, avg({y}) AS mean_y,
            regr_sxx({y}, {x}) AS sxx, regr_sxy({y}, {x}) AS sxy,
            if(min({y}) = max({y}), 0D, regr_syy({y}, {x})) AS syy)""")


def fit_from_moments(moments_col: str, penalty: float = RIDGE_PENALTY) -> Column:
    """Compute a struct of :class:`RidgeFit` fields from the :func:`moments` in ``moments_col``."""
    slope = f"({moments_col}.sxy / ({moments_col}.sxx + {sql_double(penalty)}))"
    intercept = f"({moments_col}.mean_y - {slope} * {moments_col}.mean_x)"
    r2 = f"if({moments_col}.syy = 0, 1D, 1 - {_centred_error(moments_col, slope)} / {moments_col}.syy)"
    return expr(f"""struct(
            {moments_col}.n AS games_used, {moments_col}.all_rows - {moments_col}.n AS games_skipped,
            {slope} AS slope, {intercept} AS intercept,
            sqrt(try_divide({_centred_error(moments_col, slope)}, {moments_col}.n)) AS rmse,
            if({moments_col}.n < 2, NULL, {r2}) AS r2)""")


def rmse_of_fit(moments_col: str, fit_col: str) -> Column:
    """Compute the RMSE of the :func:`fit_from_moments` model in ``fit_col`` from the moments of held-out rows."""
    bias = f"({moments_col}.mean_y - {fit_col}.intercept - {fit_col}.slope * {moments_col}.mean_x)"
    return expr(
        f"sqrt(try_divide({_centred_error(moments_col, f'{fit_col}.slope')}, {moments_col}.n) + {bias} * {bias})"
    )


def fit_ridge(
    features: DataFrame, group_cols: Sequence[str] = (), penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Regress ``margin`` on ``rating_diff`` and return one row of :class:`RidgeFit` fields per group."""
    moments_df = features.groupBy(*group_cols).agg(
        moments("rating_diff", "margin").alias("sums")
    )
    return moments_df.select(
        *group_cols, fit_from_moments("sums", penalty).alias("fit")
    ).select(*group_cols, "fit.*")


def with_residual_rmse(
    fits: DataFrame, features: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Recompute ``rmse`` directly from the residuals, given the materialized ``fits`` of :func:`fit_ridge`.

    Small groups can be fitted almost perfectly, in which case the moment-based RMSE suffers catastrophic cancellation.
    """
    features_with_fit = lookup(
        features,
        fits.select(*group_cols, "slope", "intercept"),
        group_cols,
        how="inner",
    )
    errors = features_with_fit.groupBy(*group_cols).agg(
        expr("sqrt(avg(pow(margin - intercept - slope * rating_diff, 2))) AS rmse")
    )
    return fits.drop("rmse").join(errors, list(group_cols)).select(*fits.columns)


def fit_ratings(
    games: DataFrame,
    stats: DataFrame,
    rating_cols: Sequence[str],
    penalty: float = RIDGE_PENALTY,
) -> dict[str, RidgeFit]:
    """Fit one model per rating column of ``stats`` in a single pass, skipping games with a missing score."""
    ratings = stats.select("team_id", *rating_cols)
    if fits_broadcast(ratings):
        differences = [
            model_difference(name, GAME_SIDES).alias(name) for name in rating_cols
        ]
        features = join_teams_to_games(games, ratings).select(
            home_margin().alias("margin"), *differences
        )
        moments_df = features.agg(
            *[moments(name, "margin").alias(name) for name in rating_cols]
        )
    else:
        moments_df = _moments_in_blocks(games, ratings, list(rating_cols))
    fits = moments_df.select(
        *[fit_from_moments(name, penalty).alias(name) for name in rating_cols]
    ).first()
    return {name: RidgeFit(**fits[name].asDict()) for name in rating_cols}


def fit_linear(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    penalty: float = RIDGE_PENALTY,
) -> tuple[LinearModel, float] | None:
    """Return the ridge model of ``label`` on ``feature_cols`` and its training RMSE, or None if no row is labelled."""
    columns = [*feature_cols, "_label"]
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    count, means, covariances = (
        df.select(*feature_cols, label.alias("_label"))
        .filter("_label IS NOT NULL")
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in columns)})",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in pairs)})",
        )
        .first()
    )
    if count == 0:
        return None
    scatter = np.empty((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        scatter[i, j] = scatter[j, i] = count * covariance
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(feature_cols)), scatter[:-1, -1]
    )
    residual_weights = np.append(-slopes, 1.0)
    model = LinearModel(
        dict(zip(feature_cols, slopes.tolist(), strict=True)),
        float(residual_weights @ means),
    )
    return model, math.sqrt(
        max(residual_weights @ scatter @ residual_weights, 0.0) / count
    )


def _moments_in_blocks(
    games: DataFrame, ratings: DataFrame, rating_cols: list[str]
) -> DataFrame:
    """Return one row with the :func:`moments` of each rating, for a ratings table too large to broadcast.

    Joins would shuffle and sort all games once per side. Instead, each game's two keys and margin are shuffled
    once, and both teams' ratings are sent to the block that holds them.
    """
    key_type = ratings.schema["team_id"].dataType
    keys = [
        team_key(games, side).cast(key_type).alias(endpoint)
        for side, endpoint in zip(GAME_SIDES, EDGE, strict=True)
    ]
    results = games.select(*keys, home_margin().cast("double").alias("margin"))
    # NumPy arrays cannot distinguish null from NaN, so track nulls in separate flag columns.
    edges = results.selectExpr("*", "margin IS NOT NULL AS is_scored")
    teams = ratings.selectExpr(
        "team_id",
        *[f"double({name}) AS {name}" for name in rating_cols],
        *[f"{name} IS NOT NULL AS {name}_known" for name in rating_cols],
    )
    vertex_cols = teams.columns[1:]

    def compute_cell_moments(cell: Edges) -> Arrays:
        is_scored = cell["is_scored"]
        y = cell["margin"][is_scored]
        stats = {
            "rows": len(is_scored),
            "n": len(y),
            "low": y.min(initial=np.inf),
            "high": y.max(initial=-np.inf),
        }
        for name in rating_cols:
            both_known = cell.own(f"{name}_known") * cell.other(f"{name}_known") > 0
            x = np.where(both_known, cell.own(name) - cell.other(name), 0)[is_scored]
            mean_x, mean_y = stats["means", name] = x.sum() / max(
                len(y), 1
            ), y.sum() / max(len(y), 1)
            dx, dy = x - mean_x, y - mean_y
            stats["scatter", name] = np.sum(dx * dx), np.sum(dx * dy), np.sum(dy * dy)
        return stats

    with BlockGraph(
        edges, teams, Salting.detect(edges, EDGE).one_salt(edges, EDGE)
    ) as graph:
        cell_moments = graph.measure_edges(
            lambda block: {name: block[name] for name in vertex_cols},
            compute_cell_moments,
        )
    schema = ", ".join(f"{name} {_MOMENTS_TYPE}" for name in rating_cols)
    return create_small_df(
        games.sparkSession,
        [[_merge_moments(cell_moments, name) for name in rating_cols]],
        schema,
    )


def _merge_moments(cell_moments: Arrays, rating_col: str) -> dict[str, float]:
    """Merge per-cell moments, each centred on its own means, into the overall :func:`moments` of one rating."""
    counts = {
        "all_rows": int(cell_moments["rows"].sum()),
        "n": int(cell_moments["n"].sum()),
    }
    if not counts["n"]:
        return counts
    is_nonempty = cell_moments["n"] > 0
    sizes = cell_moments["n"][is_nonempty]
    means = cell_moments["means", rating_col][is_nonempty]
    with np.errstate(all="ignore"):
        mean_x, mean_y = mean = sizes @ means / counts["n"]
        dx, dy = (means - mean).T
        sxx, sxy, syy = (
            cell_moments["scatter", rating_col].sum(axis=0)
            + np.array([dx * dx, dx * dy, dy * dy]) @ sizes
        )
    is_constant = cell_moments["low"].min() == cell_moments["high"].max()
    return counts | {
        "mean_x": mean_x,
        "mean_y": mean_y,
        "sxx": sxx,
        "sxy": sxy,
        "syy": 0.0 if is_constant else syy,
    }


def _centred_error(moments_col: str, slope: str) -> str:
    return f"greatest({moments_col}.syy - 2 * {slope} * {moments_col}.sxy + {slope} * {slope} * {moments_col}.sxx, 0D)"
