"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node is merged into the node with the smallest hash among itself and its neighbours. Each
iteration shrinks the graph by a constant fraction, so even a long chain takes O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges`` (long columns ``a`` and ``b``).

    A component's id is the id of one of its nodes. Nodes with only self-loops are excluded.
    """
    leaders_by_iteration = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, salt=len(leaders_by_iteration))
        leaders_by_iteration.append(leaders)
        for endpoint in ("a", "b"):
            joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)

    labels = edges.toDF("node", "component")
    for leaders in reversed(leaders_by_iteration):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = joined.select("node", component)
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(undirected.where(F.col("a") != F.col("b")).distinct())


def _elect_leaders(edges: DataFrame, salt: int) -> DataFrame:
    priorities = [
        F.struct(F.xxhash64(endpoint, F.lit(salt)), F.col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*priorities).alias("draw")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("draw")["id"].alias("leader"))
    )
