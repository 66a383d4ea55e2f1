"""Ranked lexical search: the documents that best match each of a set of items.

A document's score for an item is a sum over the item's terms of the term's
weight, higher for rarer terms, times the term's impact in the document, which
grows with its occurrences and falls with the document's length.  That is the
inner product of two vectors, so documents are searched by vector length:

* each task orders its documents' vectors by length and cuts them into buckets;
* a bucket whose longest vector times the item's length stays below the score
  of the ten best documents so far holds no better one (Cauchy-Schwarz), nor do
  the buckets behind it;
* in other buckets, a document can only reach that score if its coordinate on
  each of the item's terms is high enough, so the rarest term with such a bound
  selects the candidates;
* candidates are scored exactly in 64-bit integers, and the tasks' best
  documents are merged.

Only terms of the items are kept of a document.  Items are searched in blocks,
so their number is not bounded by memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.llm.shingles import NOT_ALNUM, chunks, word_hashes
from geopanel.llm.tables import stored

TOP = 10  # documents returned for each item
BUCKET = 1024  # documents in a bucket
BLOCK = 4096  # items searched at a time
LENGTH_SHARE = 75  # percent of a document's length that counts against it
MARGIN = 1e-9  # rounding of lengths and coordinates


@dataclass(frozen=True)
class Query:
    """An item's distinct terms, by their place in the vocabulary, with weight
    times repeats (``gains``) and with unit length (``unit``), and its length."""

    terms: np.ndarray
    gains: np.ndarray
    unit: np.ndarray
    length: float


@dataclass(frozen=True)
class Corpus:
    """Documents with terms, all their terms, and each vocabulary term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def query(self, terms: np.ndarray, repeats: np.ndarray) -> Query:
        side = repeats * np.sqrt(self.weights[terms])  # both vectors carry the root of a term's weight
        length = float(np.sqrt((side ** 2).sum()))
        return Query(terms, repeats * self.weights[terms], side / (length or 1.0), length)

    def impacts(self, occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Impact of terms with ``occurrences`` in documents of ``sizes`` terms."""
        m = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * self.documents) // max(1, self.terms)
        return (1_000_000_000 * occurrences) // (1000 * occurrences + 8 * m)


class Best:
    """The best documents of one item so far, highest score first, then lowest doc_id."""

    def __init__(self, top: int):
        self.top, self.scores, self.docs = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
            order = np.lexsort((docs, -scores))[:self.top]
            self.scores, self.docs = scores[order], docs[order]


def _take(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of ``counts[k]`` entries from ``starts[k]`` on, for all k."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def search(corpus: Corpus, queries: list[Query], best: list[Best], docs: np.ndarray, sizes: np.ndarray,
           offsets: np.ndarray, terms: np.ndarray, occurrences: np.ndarray, bucket: int = BUCKET) -> None:
    """Take the documents that rank among the ``best`` of each query into them.

    Document k holds the vocabulary terms ``terms[offsets[k]:offsets[k + 1]]``.
    """
    counts = np.diff(offsets)
    impacts = corpus.impacts(occurrences, np.repeat(sizes, counts))
    values = impacts * np.sqrt(corpus.weights[terms])
    lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(docs)), counts), values ** 2, len(docs)))
    order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    gains = np.zeros(len(corpus.weights), np.int64)
    waiting = range(len(queries))
    for start in range(0, len(order), bucket):
        rows = order[start:start + bucket]
        at = _take(offsets[rows], counts[rows])
        held, impact = terms[at], impacts[at]
        owner = np.repeat(np.arange(len(rows)), counts[rows])
        firsts = np.cumsum(counts[rows]) - counts[rows]
        by_term = np.argsort(held, kind="stable")
        cuts = np.searchsorted(held[by_term], np.arange(len(gains) + 1))
        unit = values[at] / lengths[rows][owner]
        reachable = []
        for k in waiting:
            query = queries[k]
            bound = query.length * lengths[rows[0]]
            if best[k].least() > bound * (1 + MARGIN):
                continue  # nor can any later bucket
            reachable.append(k)
            cosine = min(1.0, best[k].least() / bound)
            lowest = query.unit * cosine - np.sqrt((1 - query.unit ** 2).clip(0) * (1 - cosine ** 2)) - MARGIN
            must = query.terms[lowest > 0]
            gains[query.terms] = query.gains
            if len(must):
                rarest = np.argmin(cuts[must + 1] - cuts[must])
                found = by_term[cuts[must[rarest]]:cuts[must[rarest] + 1]]
                some = owner[found[unit[found] >= lowest[lowest > 0][rarest]]]
                scores = np.zeros(len(some), np.int64)
                if len(some):
                    size = counts[rows[some]]
                    places = _take(firsts[some], size)
                    scores = np.add.reduceat(impact[places] * gains[held[places]], np.cumsum(size) - size)
                best[k].add(scores, docs[rows[some]])
            else:
                best[k].add(np.add.reduceat(impact * gains[held], firsts), docs[rows])
            gains[query.terms] = 0
        waiting = reachable


def _held_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, the number of terms (``size``), and the vocabulary terms each
    document holds with their occurrences."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        likely = np.zeros(1 << 16, bool)
        likely[known >> np.uint64(48)] = True
        for batch in batches:
            for first, offsets, data in chunks(batch.column(1)):
                hashes, starts = word_hashes(offsets, data, NOT_ALNUM)
                some = np.flatnonzero(likely[hashes >> np.uint64(48)])
                at = np.searchsorted(known, hashes[some])
                hit = known[np.minimum(at, len(known) - 1)] == hashes[some]
                row = np.searchsorted(starts, some[hit], "right") - 1
                found, occurrences = np.unique(row * np.int64(len(known)) + at[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(found, np.arange(len(offsets)) * np.int64(len(known))), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(first, len(offsets) - 1), "size": np.diff(starts).astype(np.int64),
                    "terms": pa.ListArray.from_arrays(cuts, pa.array((found % len(known)).astype(np.int32))),
                    "occurrences": pa.ListArray.from_arrays(cuts, pa.array(occurrences.astype(np.int32)))})

    return docs.mapInArrow(read, "doc_id long, size long, terms array<int>, occurrences array<int>")


def _search_block(docs: DataFrame, items: list[T.Row], item_type: T.DataType, top: int, bucket: int) -> DataFrame:
    """The best documents of one block of items."""
    spark = docs.sparkSession
    hashes = [np.concatenate([word_hashes(offsets, data, NOT_ALNUM)[0] for _, offsets, data in chunks(pa.array([item[1]], pa.string()))])
              for item in items]
    vocabulary = np.unique(np.concatenate(hashes))
    names = spark.createDataFrame([(k, item[0]) for k, item in enumerate(items)],
                                  T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]))
    if not len(vocabulary):
        return names.select("item_id", *(F.lit(0).cast(kind).alias(name) for name, kind in
                                         (("rank", "int"), ("doc_id", "long"), ("score", "long")))).limit(0)
    held = stored(_held_terms(docs, vocabulary), "terms")
    documents, total = held.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    corpus = Corpus(documents, total, weights)
    queries = [corpus.query(*np.unique(np.searchsorted(vocabulary, h), return_counts=True)) for h in hashes]
    sent = spark.sparkContext.broadcast((corpus, queries))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = sent.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            terms, occurrences = batch.column(2), batch.column(3)
            search(corpus, queries, best, batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                   terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py(), terms.flatten().to_numpy(),
                   occurrences.flatten().to_numpy().astype(np.int64), bucket)
        yield pa.record_batch({
            "item": np.repeat(np.arange(len(best), dtype=np.int32), [len(b.docs) for b in best]),
            "doc_id": np.concatenate([b.docs for b in best]), "score": np.concatenate([b.scores for b in best])})

    found = held.where("doc_id is not null and size(terms) > 0").mapInArrow(find, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, bucket: int = BUCKET,
                     block: int = BLOCK) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``top`` documents with
    the highest scores above 0, equal scores by ascending doc_id.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z in lower case, recognised by 64-bit hashes.  Reads
    doc_id and text of ``docs``, item_id and text of ``items``.  Items without
    terms, empty or null, get no rows; equal rows of ``items`` count once, and
    different texts under one item_id are ranked each on its own.  Documents
    without a doc_id count in the weights but are not returned; rows that repeat
    a doc_id are ranked each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    rows, found = items.toLocalIterator(), []
    while some := list(islice(rows, block)):
        found.append(_search_block(docs, some, items.schema["item_id"].dataType, top, bucket))
    return reduce(DataFrame.unionByName, found) if found else items.select(
        "item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
