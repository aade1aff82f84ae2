"""Bayesian ratings with uncertainty estimates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    sqrt,
    var_pop,
)

from matchrank.functions.calendar import sql_date
from matchrank.functions.numbers import sql_double
from matchrank.operators.months import months_of_play, replay_months
from matchrank.operators.sides import game_sides
from matchrank.scaling.scratch import materialize_with_metrics

# Width of the central 90% interval of a normal distribution, in standard deviations.
_MIDDLE_RANGE = 3.29
_PLAUSIBLE_DEVIATIONS = 3.0


def empirical_bayes(games: DataFrame) -> DataFrame:
    """Compute shrunk ratings from clean games, estimating the shrinkage ``alpha`` from the data.

    ``alpha`` is the within-team variance of margins divided by the variance of the true team means.
    If the data show no real differences between teams, it is null and every rating is 0.
    """
    teams, metrics = materialize_with_metrics(
        game_sides(games)
        .groupBy("team_id")
        .agg(
            count("*").alias("games_played"),
            avg("margin").alias("avg_margin"),
            var_pop("margin").alias("variance"),
        ),
        noise="try_divide(sum(variance * games_played), sum(games_played - 1))",
        mean_square="avg(avg_margin * avg_margin)",
        noise_share="avg(1 / games_played)",
    )
    within_variance = metrics["noise"]
    between_variance = (
        0.0
        if within_variance is None
        else metrics["mean_square"] - within_variance * metrics["noise_share"]
    )
    alpha = lit(
        within_variance / between_variance if between_variance > 0 else None
    ).cast("double")
    effective_games = col("games_played") + alpha
    return teams.drop("variance").withColumns(
        {
            "alpha": alpha,
            "rating_bayes": coalesce(
                col("games_played") / effective_games * col("avg_margin"), lit(0.0)
            ),
            "rating_sd": sqrt(lit(within_variance).cast("double") / effective_games),
        }
    )


@dataclass(frozen=True)
class MarginScale:
    """Location and scale of the home margin, robust to outliers such as mistyped scores."""

    centre: float
    deviation: float

    @classmethod
    def of(cls, games: DataFrame) -> MarginScale:
        """Estimate location and scale from the median and central 90% interval of clean games' margins."""
        quantiles = games.selectExpr(
            "approx_percentile(home_score - away_score, array(0.05, 0.5, 0.95))"
        ).first()[0]
        p05, median, p95 = quantiles or (0.0, 0.0, 0.0)
        return cls(median, (p95 - p05) / _MIDDLE_RANGE or 1.0)

    def plausible_margin(self) -> str:
        """Return a SQL expression for the centred home margin, clipped to three standard deviations."""
        limit = sql_double(_PLAUSIBLE_DEVIATIONS * self.deviation)
        return f"greatest(-{limit}, least({limit}, home_score - away_score - {sql_double(self.centre)}))"


def dynamic_ratings(
    games: DataFrame, skill_share: float = 0.5, yearly_drift: float = 0.4
) -> DataFrame:
    """Return each team's month-end ``strength`` and ``strength_sd``, in points, from its first game onwards.

    Runs a Kalman filter over materialized clean games with one Gaussian state per team, following
    Glickman (1999), "Parameter estimation in large dynamic paired comparison experiments". Strengths
    follow a random walk, so the variance grows every month. Each game then updates the estimate
    towards its margin, with less weight when the opponent's strength is more uncertain.

    ``skill_share`` is the fraction of margin variance explained by differences in strength, and
    ``yearly_drift`` is the standard deviation of a year's change in strength, relative to that between teams.
    The output covers every month up to the last month of play, including months with no games.
    """
    if not 0 < skill_share < 1:
        raise ValueError(f"skill_share must lie between 0 and 1, not {skill_share!r}")
    scale = MarginScale.of(games)
    prior_variance = skill_share * scale.deviation**2 / 2
    noise_variance = sql_double((1 - skill_share) * scale.deviation**2)
    drift_variance = sql_double(prior_variance * yearly_drift**2 / 12)

    def predict_variance(prefix: str = "") -> str:
        return f"({prefix}variance + {drift_variance} * coalesce(months_between(month_start, {prefix}updated), 0))"

    # Rematches share the same opponent uncertainty, so they are averaged into one observation.
    home_weight, away_weight = (
        f"1 / ({noise_variance} / meetings + {predict_variance(opponent)})"
        for opponent in ("away_", "home_")
    )
    residual = "(margin - home_strength + away_strength)"
    posterior_variance = f"(1 / (1 / {predict_variance()} + weight))"
    months = months_of_play(games)
    initial_state, *states = replay_months(
        games,
        months,
        start=[
            "0L AS games_played",
            "0D AS strength",
            f"{sql_double(prior_variance)} AS variance",
            "date(NULL) AS updated",
        ],
        per_pairing={
            "meetings": "count(*)",
            "margin": f"avg({scale.plausible_margin()})",
        },
        evidence={
            "games": ("meetings", "meetings"),
            "weight": (home_weight, away_weight),
            "pull": (f"{residual} * {home_weight}", f"-{residual} * {away_weight}"),
        },
        update=[
            "games_played + coalesce(games, 0) AS games_played",
            f"strength + coalesce(pull * {posterior_variance}, 0) AS strength",
            f"coalesce({posterior_variance}, variance) AS variance",
            "coalesce(month_start, updated) AS updated",
        ],
    )
    history = initial_state.limit(0)
    for month, state in zip(months, states, strict=True):
        history = history.union(state.filter(f"updated = {sql_date(month)}"))
    # The history has one row per team and month played; forward-fill the idle months.
    next_update = lead("updated").over(Window.partitionBy("team_id").orderBy("updated"))
    valid_to = coalesce(
        add_months(next_update, -1), lit(max(months, default=None)).cast("date")
    )
    valid_months = explode(sequence("updated", "last_idle", expr("INTERVAL 1 MONTH")))
    filled_df = history.withColumn("last_idle", valid_to).withColumn(
        "month_start", valid_months
    )
    return filled_df.selectExpr(
        "month_start",
        "team_id",
        "games_played",
        "CAST(months_between(month_start, updated) AS INT) AS idle_months",
        "strength",
        f"sqrt({predict_variance()}) AS strength_sd",
    )
