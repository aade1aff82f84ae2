"""Graph analysis of the schedule: connected components and PageRank on the win graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from matchrank.operators.sides import game_sides
from matchrank.scaling.block_graph import BlockGraph
from matchrank.scaling.components import component_labels
from matchrank.scaling.graph import EDGE
from matchrank.scaling.joins import lookup, materialize_if_large
from matchrank.scaling.scratch import materialize, materialize_with_metrics


def schedule_components(games: DataFrame) -> DataFrame:
    """Return the id (smallest team id) and size of each team's connected component in the schedule graph."""
    labels = component_labels(games.select("home_id", "away_id"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return (
        lookup(labels, materialize_if_large(components), ["label"])
        .drop("label")
        .withColumnRenamed("node", "team_id")
    )


def win_graph_ratings(
    games: DataFrame, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each team's ``defeats`` and PageRank (``credit``) from clean games.

    Each defeat is an edge from loser to winner. Unbeaten teams are dangling nodes whose rank is
    redistributed across all teams, so the ranks always sum to 1.
    """
    records = materialize(win_records(games))
    teams, metrics = materialize_with_metrics(
        records.groupBy("team_id").agg(F.sum("defeats").alias("defeats")),
        teams="greatest(count(*), 1)",
        unbeaten="count_if(defeats = 0)",
    )
    initial_rank = 1 / metrics["teams"]
    dangling_mass = metrics["unbeaten"] * initial_rank
    with BlockGraph(
        records.filter("wins > 0").drop("defeats"),
        teams.withColumn("credit", lit(initial_rank)),
    ) as graph:
        for _ in range(passes):
            dangling_mass = _propagate_credit(
                graph,
                (1 - damping + damping * dangling_mass) / metrics["teams"],
                damping,
            )
        return graph.table("defeats BIGINT, credit DOUBLE")


def win_records(games: DataFrame) -> DataFrame:
    """Count each team's ``wins`` and ``defeats`` against each of its opponents."""
    counts = expr("count_if(margin > 0) AS wins"), expr(
        "count_if(margin < 0) AS defeats"
    )
    return game_sides(games).groupBy(*EDGE).agg(*counts)


def _propagate_credit(graph: BlockGraph, base_rank: float, damping: float) -> float:
    """Run one PageRank iteration and return the total rank of the unbeaten teams (the dangling mass).

    Each team receives ``base_rank`` plus damped contributions from the teams it has beaten.
    """
    metrics = graph.step(
        lambda teams: {"share": teams["credit"] / np.maximum(teams["defeats"], 1)},
        lambda edges: [("won", edges["wins"] * edges.other("share"))],
        lambda _teams, sums: {"credit": base_rank + damping * sums["won"]},
        lambda teams: {"unclaimed": teams["credit"][teams["defeats"] == 0].sum()},
    )
    return float(metrics["unclaimed"].sum())
