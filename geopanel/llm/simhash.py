"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

A fingerprint has 64 bits.  Each bit is the majority vote of the hashes of the
text's word shingles, so texts that share most shingles get fingerprints that
differ in few bits.  Fingerprints link when they differ in at most ``RADIUS``
bits, and then some value lies within half that distance of both.  So every
fingerprint emits all values within ``RADIUS / 2`` of it, and those that emit
the same value link: the values are the shuffle key, and no pair of documents
is ever listed.

* Equal fingerprints are one row until the end, so groups of copies cost nothing.
* The ball of a fingerprint has 2081 values, and most fingerprints have no
  neighbour.  Those are found first by the same search on two thirds of the
  bits at a time.  Of the at most four bits in which a pair differs, two thirds
  hold at most two, so balls of radius one, with some 40 values each, meet
  there.  A fingerprint that meets no other in any of the three views is alone.
* Members of one ball are linked to the smallest one, never with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.llm.tables import components, stored

WIDTH = 4  # words in a shingle
SEED = 42
RADIUS = 4  # bits in which linked fingerprints may differ
VOTES = 1 << 16  # shingles counted at a time
ALL = (1 << 64) - 1
THIRDS = [(1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]  # of the bits

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None) -> int:
    """The 64 bits as an unsigned number; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer than ``WIDTH`` words is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    first, last = [0, *ends], ends[WIDTH - 1:] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for k in range(0, len(last), VOTES):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b - 1], SEED) for a, b in zip(first[k:], last[k:k + VOTES])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), "big")


def ball(radius: int, mask: int = ALL) -> np.ndarray:
    """All patterns of up to ``radius`` bits within ``mask``; a value XOR each
    of them is every value within that distance."""
    bits = [1 << k for k in range(64) if mask >> k & 1]
    return np.array([sum(some) for n in range(radius + 1) for some in combinations(bits, n)], np.uint64)


def _meetings(prints: DataFrame, views: list[tuple[int, np.ndarray]]) -> DataFrame:
    """(print, low): each fingerprint with the smallest one, itself or another,
    that emits the same value in one of the ``views``.

    In a view of some bits, a fingerprint emits these bits changed by each of
    the view's patterns.  Values that a single fingerprint emits are left out.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(every, len(every) // 512 + 1):
                for bits, patterns in views:
                    # All other bits are set, so that values of different views differ.
                    values = (part | np.uint64(ALL ^ bits))[:, None] ^ patterns
                    yield pa.record_batch({"value": values.ravel().view(np.int64),
                                           "print": np.repeat(part, len(patterns)).view(np.int64)})

    same = Window.partitionBy("value")
    return (prints.select("print").mapInArrow(emit, "value long, print long")
            .select("print", F.min("print").over(same).alias("low"), F.max("print").over(same).alias("high"))
            .where("low != high").select("print", "low").distinct())


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint as 16 hexadecimal digits, and
    component_id, the smallest doc_id reachable over links.

    Texts without words, empty texts and nulls have fingerprint zero, which
    links like any other.  Rows with a null doc_id take part and get the
    component of the rest of their group, null if no row of it has a doc_id.
    Rows that repeat a doc_id are each returned.  Other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py()) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column(0), "print": found.view(np.int64)})

    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                  .mapInArrow(read, "doc_id long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")

    pairs_of_thirds = [ALL ^ third for third in THIRDS]
    near = _meetings(prints, [(bits, ball(RADIUS // 4, bits)) for bits in pairs_of_thirds]).select("print").distinct()
    links = _meetings(stored(near, "near"), [(ALL, ball(RADIUS // 2))])
    found = components(links.select(F.col("low").alias("a"), F.col("print").alias("b"))).withColumnRenamed("node", "print")

    grouped = prints.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(first, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
