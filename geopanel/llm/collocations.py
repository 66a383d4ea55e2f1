"""Phrases whose words occur together far more often than apart, by language.

Phrases of two to four words are counted by partitioning (the SON method).
Texts are mined in shards.  A phrase with the support asked for over all texts
reaches a proportional share of it in at least one shard, so each shard is
mined completely at that lowered support, and the phrases found anywhere are
the candidates.  All texts are then read again to count exactly these.

* Mining runs over single words and pairs first.  Longer phrases are mined only
  where all their pairs are candidates, as none of them can be rarer than the
  phrase.
* With many shards the lowered support is a single occurrence.  Every
  occurrence is then reported, and the sum over shards tells the candidates.
* Mining works on 64-bit hashes.  Candidates are marked in a bit table whose
  size is bounded; chance hits in it cost time and never change the result, as
  the final counts are taken by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.llm.shingles import chunks, combine, mix, word_spans
from geopanel.llm.tables import stored

SUPPORT = 30  # occurrences that a phrase needs in a language
LONGEST = 4  # words in a phrase
COVERED = 80  # percent of a phrase's occurrences inside one longer phrase that make it a mere part of that
TOP = 2000  # phrases returned for each language
SHARD = 1 << 20  # bytes of text mined at a time; a longer text is one shard
TABLE = 28  # log2 of the most bits that mark candidates

_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _STOPS.copy()
_GAPS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Marks:
    """A bit table of phrase hashes."""

    def __init__(self, phrases: DataFrame):
        """Mark the column ``phrase`` of a stored table."""
        self.bits = min(TABLE, max(12, (16 * phrases.count()).bit_length()))
        place = F.shiftrightunsigned("phrase", 64 - self.bits)
        words = (phrases.groupBy(F.shiftright(place, 6).alias("word"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(phrase, {64 - self.bits}) & 63 as int))")).alias("marks"))
                 .toArrow())
        self.words = np.zeros(1 << (self.bits - 6), np.uint64)
        self.words[words["word"].to_numpy()] = words["marks"].to_numpy().view(np.uint64)

    def has(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass(frozen=True)
class Shard:
    """Texts of one language (``data``) and their words: hashes, lengths, and
    which piece each lies in."""

    lang: str
    data: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    pieces: np.ndarray

    def words(self) -> pa.Array:
        """The words in lower case."""
        ends = np.append(0, np.cumsum(self.lengths)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.lengths), pa.py_buffer(ends), pa.py_buffer(_LOWER[self.data[~_GAPS[self.data]]]))

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase of ``length`` words from each word on, and whether
        it lies within one piece."""
        salt = np.frombuffer(self.lang.encode().ljust(8, b"\0")[:8], np.uint64)
        count = max(0, len(self.hashes) - length + 1)
        return mix(combine(self.hashes, length) + salt), self.pieces[length - 1:] == self.pieces[:count]

    def possible(self, length: int, pairs: Marks) -> np.ndarray:
        """Where phrases of ``length`` words lie within a piece and have candidate pairs only."""
        _, whole = self.phrases(length)
        hashes, _ = self.phrases(2)
        known = pairs.has(hashes)
        for k in range(length - 1):
            whole = whole & known[k:k + len(whole)]
        return whole


def shards(batch: pa.RecordBatch, most: int) -> Iterator[Shard]:
    """The texts of a (lang, text) batch, language by language, about ``most`` bytes at a time."""
    for first_row, some, _ in chunks(batch.column(1), 8 * most):
        part = batch.slice(first_row, len(some) - 1)
        for lang in pc.unique(part.column(0)).to_pylist():
            for _, offsets, data in chunks(part.column(1).filter(pc.equal(part.column(0), lang)), most):
                hashes, first, last, rows = word_spans(offsets, data, _GAPS)
                pieces = np.searchsorted(np.flatnonzero(_STOPS[data]), first) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                yield Shard(lang, data, hashes, last + 1 - first, pieces)


def _mined(texts: DataFrame, sizes: dict[str, tuple[int, int]], lengths: tuple[int, ...], support: int,
           most: int, pairs: Broadcast | None = None) -> DataFrame:
    """Candidate phrases of the given lengths, as hashes.

    ``sizes`` holds each language's bytes and those of its longest text, ``most``
    the bytes of a shard.
    """
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shards(batch, most):
                total, longest = sizes[shard.lang]
                lowered = support * len(shard.data) // total + 1
                # If no shard can hold a support-th of the language, every occurrence is reported and the sums are exact.
                exact = support * max(most, longest) < total
                for length in lengths:
                    hashes, whole = shard.phrases(length)
                    found, counts = np.unique(hashes[shard.possible(length, pairs.value) if pairs else whole], return_counts=True)
                    often = counts >= lowered
                    counts = counts[often] if exact else np.full(np.count_nonzero(often), support)
                    yield pa.record_batch({"phrase": found[often].view(np.int64), "count": counts.astype(np.int64)})

    return stored(texts.mapInArrow(mine, "phrase long, count long").groupBy("phrase").agg(F.sum("count").alias("count"))
                  .where(F.col("count") >= support).select("phrase"), "candidates")


def phrase_counts(docs: DataFrame, support: int = SUPPORT, most: int = SHARD) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``LONGEST`` words with at
    least ``support`` occurrences in a language; the count of all its words has
    an empty phrase.  There must be few languages."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text")).where("length(text) > 0")
    size = F.octet_length("text")
    sizes = {r["lang"]: (r["total"], r["longest"]) for r in
             texts.groupBy("lang").agg(F.sum(size).alias("total"), F.max(size).alias("longest")).toLocalIterator()}
    short = _mined(texts, sizes, (1, 2), support, most)
    pairs = spark.sparkContext.broadcast(Marks(short))
    long = _mined(texts, sizes, tuple(range(3, LONGEST + 1)), support, most, pairs)
    marks = spark.sparkContext.broadcast(Marks(short.union(long)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shards(batch, most):
                yield pa.record_batch({"lang": [shard.lang], "phrase": [""], "count": [len(shard.hashes)]})
                every = shard.words()
                for length in range(1, LONGEST + 1):
                    hashes, whole = shard.phrases(length)
                    at = np.flatnonzero(whole & marks.value.has(hashes))
                    _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                    words = [every.take(pa.array(at[first] + k)) for k in range(length)]
                    yield pa.record_batch({"lang": pa.repeat(shard.lang, len(first)),
                                           "phrase": pc.binary_join_element_wise(*words, " "), "count": counts.astype(np.int64)})

    return stored(texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase")
                  .agg(F.sum("count").alias("count")).where((F.col("count") >= support) | (F.col("phrase") == "")), "phrases")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP, shard: int = SHARD) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Texts are split at punctuation and line ends into pieces and those at
    spaces and tabs into words, with A-Z in lower case; phrases lie within a
    piece.  A phrase with ``a`` occurrences is cut after each of its words into
    parts with ``l`` and ``r`` occurrences; its score is the lowest
    ``2000000 * a / (l + r)``, rounded down, of the earliest cut that has it.
    Phrases that mostly occur inside one longer phrase are left out.

    Returns lang, rank, phrase, a, l, r, n (the language's words) and score.  A
    null lang is ``und``; null and empty texts have no phrases.  Rows count as
    often as they are repeated, and other columns are ignored.
    """
    counts = phrase_counts(docs, support, shard)
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("count", "a")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    # The products may exceed 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), "
                   "k -> array_join(slice(words, k, n), ' '))))")
    longer = (candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"inside is null or 100 * cast(inside as decimal(20, 0)) < {COVERED} * cast(a as decimal(20, 0))")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
