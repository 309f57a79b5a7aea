"""Connected components of links between ids, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b) the smallest id it is linked with, also through others: (id, root).

    Links are turned towards the smallest neighbour, first from the larger and then from the smaller
    side, until every component is a star around its smallest id. Each round at least halves the
    distances in practice, and no round gathers an id's neighbours in one place.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = _stored(links.join(nearest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        roots.select("id", F.col("id").alias("root")))


def _stored(links: DataFrame) -> DataFrame:
    return stored(links.distinct(), "links")
