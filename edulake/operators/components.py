"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from edulake.operators.joins import null_safe_join
from edulake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its ``component`` and the component's ``size``, given edges between ids ``a`` and ``b``.

    A component is identified by its smallest node. Each iteration merges every node into its
    lowest-hash neighbour, shrinking any graph by a constant fraction, until no edges remain. Long
    chains therefore need only O(log n) iterations, and high-degree nodes are reduced by partial
    aggregation like any other key. Each seed is used for two iterations, enough to collapse any star.
    """
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialize(_choose_leaders(edges, seed=len(contractions) // 2))
        )
        edges = materialize(_contract_links(edges, contractions[-1]))

    labels = contractions.pop().toDF("node", "label")
    for leaders in reversed(contractions):
        propagated = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = propagated.select("node", coalesce("label", "leader").alias("label"))
    labels = materialize(labels)

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return null_safe_join(labels, components, ["label"]).drop("label")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the node with the lowest seeded hash among itself and its neighbours."""

    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    return (
        edges.withColumn(
            "leader",
            when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b")),
        )
        .select(explode(array("a", "b")).alias("node"), "leader")
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )


def _contract_links(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    return (
        edges.filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
