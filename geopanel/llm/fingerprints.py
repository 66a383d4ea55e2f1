"""Packed one-permutation MinHash fingerprints of documents.

The 64-bit hashes of a text's word shingles are dealt into ``BINS`` bins by
their highest bits, and each bin keeps its smallest hash.  An empty bin takes
the value of a filled one, tried in an order that depends on the bin alone, so
two similar texts fill it alike.  Only the lowest ``BITS`` bits of each value
are stored; the likeness of two fingerprints allows for bits that agree by
chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.shingles import mix, shingle_sets

BINS = 256  # a power of two
BITS = 4
ROWS = 256  # documents fingerprinted at a time

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def fingerprint(shingles: np.ndarray) -> np.ndarray | None:
    """The bins' low bits for sorted distinct shingle hashes; None without any."""
    if not len(shingles):
        return None
    at = np.searchsorted(shingles, _EDGES)
    values = shingles[np.minimum(at, len(shingles) - 1)]
    filled = at < np.append(at[1:], len(shingles))
    empty, turn = np.flatnonzero(~filled), 0
    while len(empty):
        turn += 1
        donor = (mix(empty.astype(np.uint64) + np.uint64(turn << 20)) % np.uint64(BINS)).astype(np.int64)
        found = filled[donor]
        values[empty[found]] = values[donor[found]]
        empty = empty[~found]
    return (values & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(bits: np.ndarray | None) -> str:
    """A fingerprint as hexadecimal text; empty for a text without words."""
    return "" if bits is None else (bits[::2] << 4 | bits[1::2]).tobytes().hex()


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """Estimated Jaccard similarity, 0 to 1; two texts without words are alike."""
    if a is None or b is None:
        return float(a is b)
    chance = 0.5 ** BITS
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal (doc_id, text) out in ascending doc_id over about ``parts`` ranges.

    Within each ``part`` rows are sorted, and a last row with ``guest`` true
    repeats the row that follows the range; after the last range, that is the
    first row of all.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("at"))
    cuts = sorted(set(ids.approxQuantile("at", [k / parts for k in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    docs = docs.withColumn("at", F.col("doc_id").cast("double")).withColumn("part", F.lit(0.0))
    if cuts:
        docs = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="part").transform(docs.drop("part"))
    docs = docs.withColumn("part", F.col("part").cast("int"))
    firsts = [tuple(r) for r in docs.groupBy("part").agg(F.min("doc_id")).orderBy("part").collect()]
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    guests = F.broadcast(docs.sparkSession.createDataFrame(before, "doc_id long, before int"))
    return (docs.join(guests, "doc_id", "left")
            .select("doc_id", "text", F.explode(F.expr(
                "filter(array(struct(part, false AS guest), struct(before AS part, true AS guest)), x -> x.part IS NOT NULL)"))
                .alias("x"))
            .select("doc_id", "text", "x.*").repartition(len(firsts) or 1, "part").sortWithinPartitions("part", "guest", "doc_id"))


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited copy of it.

    In the copy, the last quarter of the characters (rounded down) gives way
    to as many first characters of the next document by doc_id, the first
    following the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and how alike the document is to its copy
    (near_edited) and to the next document (near_next).  A null text is
    empty.  Rows without a doc_id have no place in the order and are left out;
    rows that repeat one follow each other.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                  F.coalesce("text", F.lit("")).alias("text"))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        """Every row but the last against the one behind it."""
        texts = [text for _, text in rows]
        edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:])]
        own = [fingerprint(s) for s in shingle_sets(pa.array(texts, pa.large_string()))]
        new = [fingerprint(s) for s in shingle_sets(pa.array(edited, pa.large_string()))]
        return pa.record_batch({
            "doc_id": pa.array([k for k, _ in rows[:-1]], pa.int64()),
            "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array([packed(x) for x in own[:-1]], pa.string()),
            "edited_fingerprint": pa.array([packed(x) for x in new], pa.string()),
            "near_edited": pa.array([likeness(a, b) for a, b in zip(own, new)], pa.float64()),
            "near_next": pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, str]] = []
        for batch in batches:
            for doc_id, text, guest in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                rows.append((doc_id, text))
                if guest or len(rows) > ROWS:
                    yield compare(rows)
                    rows = [] if guest else rows[-1:]

    return with_next(docs, parts).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
