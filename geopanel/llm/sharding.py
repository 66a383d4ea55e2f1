"""Shards of equal size that keep linked documents together.

Balanced label propagation: documents start in shards dealt by a hash, then
move in rounds towards the shard that holds most of the documents they are
linked with.  A shard takes in no more than its quota allows: when more want
to enter, a share of them chosen by a hash of the link moves, so that a linked
group moves as one.  In the end shards above their share hand documents on to
shards below it, unlinked ones first, which makes the counts exact.

Links are given as keys: documents with the same key are linked.  Only counts
by key and shard are compared, never pairs, so a key shared by a third of all
documents costs eight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.llm.tables import stored

SLACK = 0.02  # by which shards may exceed their share between rounds


def _propagate(links: DataFrame, placed: DataFrame, shards: int, total: int) -> tuple[DataFrame, int]:
    """One round; returns the new placement and how many documents moved."""
    votes = links.join(placed, "doc_id").groupBy("link", "shard").count()
    liking = F.sum("count").alias("count")
    best = (links.join(votes, "link").groupBy("doc_id", "shard").agg(liking, F.min("link").alias("link"))
            .groupBy("doc_id").agg(F.max(F.struct("count", F.xxhash64("link", "shard"), "shard", "link")).alias("best")))
    wanted = placed.join(best, "doc_id", "left").select(
        "doc_id", "shard", F.coalesce("best.shard", "shard").alias("target"), "best.link")
    wanted = stored(wanted, "wanted")

    stay, enter = [0] * shards, [0] * shards
    for row in wanted.groupBy("shard", "target").count().collect():
        (stay if row["shard"] == row["target"] else enter)[row["target"]] += row["count"]
    quota = total / shards * (1 + SLACK)
    share = [min(1.0, max(0.0, quota - s) / e) if e else 0.0 for s, e in zip(stay, enter)]
    admitted = F.get(F.array(*map(F.lit, share)), F.col("target")) * 1_000_000
    moved = (F.col("target") != F.col("shard")) & (F.pmod(F.xxhash64("link", "target"), F.lit(1_000_000)) < admitted)
    return wanted.select("doc_id", F.when(moved, F.col("target")).otherwise(F.col("shard")).alias("shard")), sum(enter)


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """(doc_id, shard, slot): every document's shard, 0 to ``shards`` - 1, and
    its place in it, gapless from 0.  Shard sizes differ by one at most.

    ``docs`` holds doc_id once per document; ``links`` holds (doc_id, link),
    any number for a document.  Links of a single document and null links are
    ignored.
    """
    spark = docs.sparkSession
    total = docs.count()
    links = links.where("link is not null")
    shared = links.groupBy("link").count().where("count > 1").select("link")
    links = stored(links.join(shared, "link").select("doc_id", "link"), "links")
    placed = stored(docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")), "placed")
    for _ in range(rounds):
        placed, moving = _propagate(links, placed, shards, total)
        if not moving:
            break

    # Number each shard's documents, linked ones first, in parts that run side by side.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(placed.join(links.select("doc_id", F.lit(0).alias("alone")).distinct(), "doc_id", "left").select(
        "doc_id", "shard", F.coalesce("alone", F.lit(1)).alias("alone"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).alias("part")), "placed")
    before = Window.partitionBy("shard").orderBy("alone", "part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "alone", "part").count().withColumn(
        "before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "alone", "part").orderBy("doc_id")) - 1
    numbered = placed.withColumn("place", place).join(sizes, ["shard", "alone", "part"]).select(
        "doc_id", "shard", (F.col("place") + F.col("before")).alias("slot"))

    # Places beyond a shard's share become, in order, the missing places of other shards.
    have = dict.fromkeys(range(shards), 0) | {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    share = {s: total // shards + (k < total % shards) for k, s in enumerate(sorted(have, key=lambda s: (-have[s], s)))}
    surplus, missing, out, into = 0, 0, [], []
    for s in range(shards):
        out.append(surplus - share[s])
        surplus += max(0, have[s] - share[s])
        if have[s] < share[s]:
            into.append((missing, s, have[s]))
            missing += share[s] - have[s]
    extra = F.col("slot") + F.get(F.array(*map(F.lit, out)), F.col("shard"))
    moved = F.lit(None).cast("struct<shard: int, slot: long>")
    for first, s, slot in into:
        moved = F.when(F.col("extra") >= first, F.struct(F.lit(s).alias("shard"), (F.col("extra") - first + slot).alias("slot"))
                       ).otherwise(moved)
    kept = F.struct("shard", "slot")
    limit = F.get(F.array(*(F.lit(share[s]) for s in range(shards))), F.col("shard"))
    return (numbered.withColumn("extra", extra)
            .withColumn("to", F.when(F.col("slot") < limit, kept).otherwise(moved)).select("doc_id", "to.shard", "to.slot"))
