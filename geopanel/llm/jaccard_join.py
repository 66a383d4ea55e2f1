"""Documents linked by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap by at least ``percent`` of
their union.  Shingles are put in one order, from rare to frequent.  Documents
that link then share a shingle within the first ``n - needed + 1`` of each, or
``k`` shingles within ``k - 1`` more, where ``needed`` is the smallest overlap
that a document of ``n`` shingles can link with.  So each document is indexed
under that prefix only: rare shingles one by one, and frequent ones, which
many documents repeat, in pairs.  Every candidate pair is then verified on the
whole texts.

* How often a shingle occurs is counted over all documents and kept as three
  bit tables, sized from the bytes of text up to a bound.  Chance hits in them change the order of shingles,
  never the result.
* A shingle of one document links nothing, so most documents get no index key.
* Documents with equal shingle sets are one document in all comparisons.
* A key's place in the order says how many shingles two documents can share if
  it is the first that they have in common.  That rules out documents that
  merely repeat the same passages, whose shingles come last.
* Members of a group meet its smallest document first.  Where that leaves a
  large group in several components, its members meet about ``HUBS`` others,
  drawn anew each turn, which joins most of them at a cost in proportion to the
  group.  Then all candidates that are still in different components are
  compared, so no link between components is missed.
* After the first meeting, ``PARITY`` bits of each document say whether the number of its
  shingles in each of so many hash classes is odd.  Two sets differ in at least
  as many shingles as their bits do, which rules out most pairs that merely
  repeat the same passages before any text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.shingles import WIDTH, mix, shingle_sets
from geopanel.llm.tables import components, stored

LEVELS = (2, 16, 256)  # documents with a shingle; each level's table has an eighth of the bits of the one before
TABLE = 28  # log2 of the most bits of the first table
FREQUENT = 2  # levels that make a shingle frequent
PAIRED = 100  # documents with up to so many shingles index frequent ones in pairs
PARITY = 512  # a multiple of 64
HUBS = 16  # members of a large group, about, that all others meet in a turn
TURNS = 3  # the most turns before all that are still apart meet
BUFFER = 1 << 21  # shingles sorted at a time


def _counted(docs: DataFrame, width: int) -> list[np.ndarray]:
    """The bit tables: for each level, the shingles in that many documents."""
    spark = docs.sparkSession
    bits = max(8, (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    most = LEVELS[-1]
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    first = max(bits + 9, min(TABLE, (text_bytes // 3).bit_length()))
    sizes = [first - 3 * k for k in range(len(LEVELS))]

    def deal(found: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(found)) >> np.uint64(32 - bits)
        keep = np.ones(len(values), bool)
        keep[most:] = values[most:] != values[:-most]  # beyond the highest level a count tells nothing more
        values = values[keep]
        cuts = np.searchsorted(values >> np.uint64(32), np.arange((1 << bits) + 1, dtype=np.uint64))
        low = values.astype(np.uint32)
        filled = np.flatnonzero(np.diff(cuts))
        return pa.record_batch({"part": pa.array(filled.astype(np.int32)),
                                "low": pa.array([low[cuts[k]:cuts[k + 1]].tobytes() for k in filled], pa.binary())})

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                found.append(s)
                held += len(s)
                if held >= BUFFER:
                    yield deal(found)
                    found, held = [], 0
        if held:
            yield deal(found)

    def count(part: pa.Table) -> pa.Table:
        n = part["part"][0].as_py()
        low = np.sort(np.frombuffer(b"".join(part["low"].to_pylist()), np.uint32))
        out = {"part": pa.array([n], pa.int32())}
        for k, (least, size) in enumerate(zip(LEVELS, sizes)):
            often = low[least - 1:][low[least - 1:] == low[:max(0, len(low) - least + 1)]]
            table = np.zeros(1 << (size - bits), bool)
            table[often >> np.uint32(32 - size + bits)] = True
            out[f"level{k}"] = pa.array([np.packbits(table).tobytes()], pa.binary())
        return pa.table(out)

    parts = (docs.select("text").mapInArrow(shingles, "part int, low binary").groupBy("part")
             .applyInArrow(count, "part int, level0 binary, level1 binary, level2 binary"))
    tables = [np.zeros(1 << (size - 3), np.uint8) for size in sizes]
    for row in parts.toLocalIterator():
        for table, piece in zip(tables, row[1:]):
            table[row[0] * len(piece):(row[0] + 1) * len(piece)] = np.frombuffer(piece, np.uint8)
    return tables


def _levels(tables: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """How many levels each shingle reaches."""
    out = np.zeros(len(shingles), np.uint8)
    for table in tables:
        at = shingles >> np.uint64(65 - (8 * len(table)).bit_length())
        out += (table[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1
    return out


def index_keys(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a document is indexed, and for each how many of its
    shingles it can share with a document whose first common key this is."""
    n = len(shingles)
    needed = -(-percent * n // 100)
    order = np.lexsort((shingles, levels))
    order = order[np.searchsorted(levels[order], 1):]  # those of one document link nothing
    alone = n - len(order)
    left = np.arange(len(order), 0, -1)  # shingles from this one on
    keys, reach = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if n * 100 > PAIRED * percent or needed < 2:
        size = max(0, n - needed + 1 - alone)
        keys.append(shingles[order[:size]])
        reach.append(left[:size])
    if n <= PAIRED and needed >= 2:
        size = max(0, n - needed + 2 - alone)
        often = levels[order[:size]] >= FREQUENT
        keys.append(shingles[order[:size][~often]])
        reach.append(left[:size][~often])
        if np.count_nonzero(often) > 1:
            a, b = np.array(list(combinations(np.flatnonzero(often), 2))).T
            keys.append(mix(shingles[order[a]] * np.uint64(3) + shingles[order[b]]))
            reach.append(left[b] + 1)
    found, first = np.unique(np.concatenate(keys), return_index=True)
    return found, np.concatenate(reach)[first]


def _indexed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, and for documents with index keys these and the text."""
    tables = docs.sparkSession.sparkContext.broadcast(_counted(docs, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys, reach, bits = [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                sums.append(s.sum(dtype=np.uint64))
                found, shared = index_keys(s, _levels(tables.value, s), percent) if len(s) else (s, s)
                keys.append(found.view(np.int64) if len(found) else None)
                reach.append(shared.astype(np.int64) if len(found) else None)
                odd = np.bincount((s % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) % 2 if len(found) else None
                bits.append(None if odd is None else np.packbits(odd.astype(bool)).view(np.int64))
            linked = pa.array([k is not None for k in keys])
            longs = pa.list_(pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                "set": np.array(sums, np.uint64).view(np.int64), "keys": pa.array(keys, longs),
                "reach": pa.array(reach, longs), "bits": pa.array(bits, longs),
                "text": pa.compute.if_else(linked, batch.column(1), pa.scalar(None, batch.column(1).type))})

    found = stored(docs.mapInArrow(index, "doc_id long, n_shingles long, set long, keys array<long>, "
                                         "reach array<long>, bits array<long>, text string"), "indexed")
    tables.destroy()  # the written rows never need it again
    return found


def _may_link(x: str, y: str, percent: int) -> str:
    """Whether two rows of one key can overlap enough, as far as their sizes and places of the key tell."""
    return (f"{100 + percent} * least({x}.reach, {y}.reach) >= {percent} * ({x}.n_shingles + {y}.n_shingles) "
            f"and 100 * {x}.n_shingles >= {percent} * {y}.n_shingles and 100 * {y}.n_shingles >= {percent} * {x}.n_shingles")


def _verified(pairs: DataFrame, indexed: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = indexed.where("keys is not null").select("doc_id", "text")
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))


def _apart(entries: DataFrame, found: DataFrame) -> DataFrame:
    """The entries of keys whose documents are in several components, with their
    component, the key's lowest one and its number of entries."""
    known = entries.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     F.count("*").alias("members")).where("low != high").drop("high")
    return stored(known.join(mixed, "key"), "left")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                       percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links.

    Shingles are ``width`` words in a row; a shorter text is one shingle, and
    a text without words or a null has none and links with nothing.  Equal
    shingles are recognised by 64-bit hashes.  Rows with a null doc_id keep
    their size and get a null component; rows that repeat a doc_id share one
    component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    indexed = _indexed(docs, width, percent)
    linked = indexed.where("keys is not null and doc_id is not null")
    sets = stored(linked.groupBy("set", "n_shingles").agg(F.min("doc_id").alias("first")), "sets")
    copies = linked.select("set", "n_shingles", "doc_id").join(sets, ["set", "n_shingles"]).where("doc_id != first").select(
        F.col("first").alias("a"), F.col("doc_id").alias("b"))
    entries = linked.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "bits", F.explode(F.arrays_zip(F.col("keys").alias("key"), "reach")).alias("e")).select(
        "doc_id", "n_shingles", "bits", "e.*")

    member = F.struct("doc_id", "n_shingles", "reach")
    hubs = entries.groupBy("key").agg(F.min(member).alias("hub"), F.max("doc_id").alias("last")).where("hub.doc_id != last")
    pairs = stored(entries.select("key", member.alias("x")).join(hubs, "key")
                   .where("x.doc_id != hub.doc_id and " + _may_link("x", "hub", percent))
                   .select(F.col("hub.doc_id").alias("a"), F.col("x.doc_id").alias("b")).distinct(), "pairs")
    found = components(_verified(pairs, indexed, width, percent).union(copies))

    differ = " + ".join(f"bit_count(x.bits[{k}] ^ y.bits[{k}])" for k in range(PARITY // 64))
    near = (f"{_may_link('x', 'y', percent)} "
            f"and {100 + percent} * ({differ}) <= {100 - percent} * (x.n_shingles + y.n_shingles)")

    def links(left: DataFrame, others: DataFrame, apart: str) -> DataFrame:
        """Links between rows of ``left`` and ``others`` that share a key."""
        met = (left.alias("x").join(others.alias("y"), "key").where(F.expr(f"{apart} and {near}"))
               .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
               .distinct().join(pairs, ["a", "b"], "left_anti"))
        return stored(_verified(met, indexed, width, percent), "links")

    def merged(more: DataFrame) -> DataFrame:
        return components(more.union(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    left = _apart(entries, found)
    for turn in range(TURNS):
        crowded = left.where(F.col("members") > HUBS)
        place = F.xxhash64("doc_id", F.lit(turn)) / F.lit(2.0 ** 64) + 0.5
        more = links(crowded, crowded.where(place * F.col("members") < HUBS), "x.component != y.component")
        if more.isEmpty():
            break
        found = merged(more)
        left = _apart(left.select(entries.columns), found)
    more = links(left, left.where("component != low"), "x.component < y.component")
    if not more.isEmpty():
        found = merged(more)
    return (indexed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
