"""Intermediate tables in the shared folder and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.session import new_subdir
from geopanel.sources.storage import write_new


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it.

    Later steps neither recompute the rows nor depend on the executors that
    made them.
    """
    path = new_subdir(df.sparkSession, name)
    write_new(df, path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_ids(rows: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id of up to ``most`` rows of each ``label``, those whose doc_id has
    the lowest hashes.

    Hashes are even over 64 bits, so a cut at twice the share of rows wanted
    leaves about ``2 * most`` rows of a label to be put in order, however many
    it has.  There are few labels.
    """
    place = F.xxhash64("doc_id")
    shares = rows.groupBy(label).agg((F.lit(2.0 * most) / F.count("*")).alias("share"))
    return (rows.select("doc_id", label).join(F.broadcast(shares), label)
            .where(place / F.lit(2.0 ** 64) + 0.5 <= F.col("share"))
            .withColumn("place", F.row_number().over(Window.partitionBy(label).orderBy(place, "doc_id")))
            .where(F.col("place") <= most).select("doc_id").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b), component being
    the smallest node reachable.

    Alternates two rewritings of the edges until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    The number of edges never grows, and rounds grow with the logarithm of
    the longest path.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(lowest, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.*").where("a != b").distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
