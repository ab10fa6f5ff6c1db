"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partial aggregation and a join, so even a node with a third of all edges never has
its neighbours collected in one task. The number of rounds is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from barsieve.llm.frames import checkpoint_table
from barsieve.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two columns of the same orderable type. Edge direction and duplicates do not
    affect the result. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    links = valid_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    while True:
        links = checkpoint_table(links.distinct(), "links")
        symmetric_links = links.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        node_stats = materialize(
            symmetric_links.groupBy("node").agg(
                least("node", F.min("other")).alias("component"),
                (F.min("other") != F.max("other")).alias("branches"),
            )
        )
        # Converged to a star forest once only each component's smallest node has multiple neighbours.
        if node_stats.filter("component != node AND branches").count() == 0:
            return node_stats.select("node", "component")
        large_star = links.join(node_stats, col("low") == col("node"))
        links = _small_star(large_star.selectExpr("high", "component AS low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest among them."""
    links = materialize(links)
    min_neighbours = materialize(
        links.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    return links.join(min_neighbours, "high").selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
