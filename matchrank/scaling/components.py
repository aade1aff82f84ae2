"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from matchrank.scaling.joins import JoinStrategy, lookup
from matchrank.scaling.scratch import materialize, materialize_with_metrics


def component_labels(edges: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with the connected component ``label`` of each ``node``.

    ``edges`` has two node columns. A node paired with null or itself is isolated unless another row connects it.

    Each node is contracted into the node with the lowest hash among itself and its neighbours. This halves a
    path on average, so the iteration count is logarithmic even for long paths. On alternate iterations a node
    must choose a neighbour, which merges all the leaves of a hub at once.
    """
    edges = materialize(
        _distinct_pairs(edges, *edges.columns).filter("low IS NOT NULL")
    )
    mappings = []
    for step in itertools.count():
        candidates = "neighbour" if step % 2 else "explode(array(node, neighbour))"
        adjacency = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        label = expr(f"min_by(candidate, xxhash64({step}, candidate)) AS label")
        mappings.append(
            materialize(
                adjacency.selectExpr("node", f"{candidates} AS candidate")
                .groupBy("node")
                .agg(label)
            )
        )
        labelled_edges = lookup(
            edges,
            mappings[-1],
            ["node"],
            {"low_": ["low"], "high_": ["high"]},
            how="inner",
        )
        edges, metrics = materialize_with_metrics(
            _distinct_pairs(
                labelled_edges.filter("low_label != high_label"),
                "low_label",
                "high_label",
            ),
            links="count(*)",
        )
        if metrics["links"] == 0:
            return materialize(_resolve_labels(mappings))


def _distinct_pairs(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return df.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    ).distinct()


def _resolve_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose the ``mappings`` into final labels, joining each once, starting from the last and smallest."""
    labels = mappings[-1]
    for next_mapping, mapping in itertools.pairwise(reversed(mappings)):
        strategy = JoinStrategy.choose(mapping, next_mapping, ["label"])
        joined_df = lookup(
            mapping, labels, ["node"], {"final_": ["label"]}, strategy=strategy
        )
        labels = joined_df.selectExpr("node", "coalesce(final_label, label) AS label")
    return labels
