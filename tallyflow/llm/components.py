"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import fresh_dir


def _least(edges: DataFrame, path: str) -> DataFrame:
    """The smallest neighbour of each node, beside each of its edges.

    The neighbours are written first.  Spark then knows their size, and can
    send them to the edges or split the edges of a node that has very many.
    """
    edges.groupBy("node").agg(F.min("to").alias("least")).write.parquet(path)
    return edges.join(edges.sparkSession.read.schema("node BIGINT, least BIGINT").parquet(path), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids, in any order and number; nulls and
    links of a node to itself are ignored.  Returns ``node`` and ``component``
    for every node with a link, except the smallest of each component itself.

    Each round hangs a node's larger neighbours, then its smaller ones, below
    the smallest of them, until every component is a star.  Nothing but two
    totals per round reaches the driver.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"), (a != b).alias("apart"))
    edges = edges.where("apart").drop("apart").distinct()
    before, round_no = None, 0
    while True:
        path = f"{folder}/round-{round_no}"
        edges.write.parquet(path)
        edges = spark.read.schema("node BIGINT, to BIGINT").parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("to", "component")
        before, round_no = state, round_no + 1
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        below = _least(both, f"{path}-all").where("to > node").select(
            F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        hung = _least(below, f"{path}-below")
        edges = (hung.select("node", F.col("least").alias("to"))
                 .unionByName(hung.where("to > least").select(F.col("to").alias("node"),
                                                              F.col("least").alias("to")))
                 .distinct())
