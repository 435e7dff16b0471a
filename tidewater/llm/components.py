"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import settled, working_tables


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Join each ``from`` with the smallest node among itself and its neighbours."""
    least = edges.groupBy("from").agg(F.min("to").alias("least"))
    return edges.join(least, "from").withColumn("least", F.least("least", "from"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``links`` (a, b).

    Each pass hangs the larger neighbours of every node, then the smaller ones, under the smallest
    node it knows. It takes a number of passes in the order of the logarithm of the longest path; a
    count and a checksum of the edges say when nothing changes any more. A node with very many
    links is aggregated before the shuffle, and its joins can be split.
    """
    with working_tables(links.sparkSession) as delete_earlier:
        edges = settled(links.filter("a <> b").select(F.greatest("a", "b").alias("from"), F.least("a", "b").alias("to"))
                        .distinct(), "links")
        before = None
        while True:
            state = edges.agg(F.count("*"), F.sum(F.xxhash64("from", "to").cast("decimal(38,0)"))).first()
            if state == before:
                return edges.select(F.col("from").alias("node"), F.col("to").alias("root"))
            before = state
            both = edges.unionByName(edges.select(F.col("to").alias("from"), F.col("from").alias("to")))
            hung = _to_smallest(both).filter(F.col("to") > F.col("from")).select(
                F.col("to").alias("from"), F.col("least").alias("to")).distinct()
            low = _to_smallest(hung)
            edges = settled(low.select(F.explode(F.array(
                F.struct("from", F.col("least").alias("to")), F.struct(F.col("to").alias("from"), F.col("least").alias("to"))
            )).alias("edge")).select("edge.*").filter(F.col("from") != F.col("to"))
                .distinct(), "links")
            delete_earlier()
