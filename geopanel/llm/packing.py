"""Packing tokenised documents into sequences with little padding.

Documents are cut into full windows and a rest shorter than a window.  How
often each length of rest occurs is all that the plan depends on: patterns of
two or three lengths that fill a window are listed, non-negative least squares
finds how often to repeat each so that together they use up the rests, and
what rounding leaves over is packed greedily, cutting the last piece of a
sequence where it does not fit.  The plan is a short table, whatever the
number of documents; the rests then take their places in it by rank.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geopanel.llm.tables import stored

WINDOW = 1024
END = 0  # token that closes each document
SALT = 64  # parts that rank the rests of one length
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


LONG_GAP = re.compile(r"\s{5000}")  # white space that the pattern's matcher may have no stack for


def _bytes_of_letters() -> dict[str, int]:
    """The vocabulary writes each byte as one printable letter: most as
    themselves, the others as the letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


@lru_cache(maxsize=2)
def _encoders(vocabulary: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    """Two encoders that give the same ids: a fast one, and one for any text."""
    code = _bytes_of_letters()
    ranks = {bytes(code[letter] for letter in token): number for token, number in json.loads(vocabulary)["model"]["vocab"].items()
             if token not in SPECIAL}
    return (tiktoken.Encoding("packing", pat_str=PATTERN, special_tokens=SPECIAL, mergeable_ranks=ranks),
            Tokenizer.from_str(vocabulary))


def _ids(text: str, fast: tiktoken.Encoding, plain: Tokenizer) -> np.ndarray:
    if LONG_GAP.search(text):
        return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
    return fast.encode_to_numpy(text, allowed_special="all")


def tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, tokens and ids (unsigned 32-bit, little-endian) of every row,
    closed by ``END``; a null text is empty and so only ``END``.

    ``vocabulary`` is the content of a byte-level BPE tokenizer's JSON file.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(sent.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                ids = [np.append(_ids(text or "", *encoders), np.uint32(END)).astype("<u4")
                       for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array([len(x) for x in ids], pa.int64()),
                                       pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, tokens long, ids binary")


def fill_counts(histogram: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts x that bring the pattern lengths' total
    closest to the histogram (least squares, accelerated projected descent).

    ``patterns`` has one row of lengths per pattern, 0 for an unused place.
    """
    size, used = len(histogram), patterns > 0

    def total(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), weights=np.repeat(x, patterns.shape[1]), minlength=size)
        out[0] = 0
        return out

    most = total(used.sum(axis=1).astype(float)).max()  # at least the largest eigenvalue
    x = y = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(steps):
        slope = np.where(used, (total(y) - histogram)[patterns], 0).sum(axis=1)
        after = np.maximum(0, y - slope / most)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        y, x, speed = after + (speed - 1) / faster * (after - x), after, faster
    return x


def plan_sequences(histogram: np.ndarray, window: int = WINDOW) -> tuple[list[tuple[int, ...]], int]:
    """Places for ``histogram[n]`` rests of n tokens, 0 < n < window.

    Returns the number of sequences and rows (rest, rank, count, start,
    length, sequence, offset): of the rests of ``rest`` tokens, those ranked
    ``rank`` to ``rank + count - 1`` put their ``length`` tokens from
    ``start`` at ``offset`` of ``sequence`` and the ones after it.
    """
    free = {n: [(n, 0, int(c), 0)] for n, c in enumerate(histogram) if n and c}  # runs (rest, rank, count, start)
    plan: list[tuple[int, ...]] = []
    sequences = 0

    def take(n: int, most: int) -> tuple[int, int, int, int]:
        rest, rank, count, start = free[n].pop()
        if count > most:
            free[n].append((rest, rank + most, count - most, start))
        if not free[n]:
            del free[n]
        return rest, rank, min(count, most), start

    def give(n: int, run: tuple[int, int, int, int]) -> None:
        if n and run[2]:
            free.setdefault(n, []).append(run)

    def fill(wanted: list[int], most: int) -> int:
        """One kind of sequence, as often as possible; returns how often."""
        nonlocal sequences
        runs, gap = [], window
        while gap and free:
            n = wanted[len(runs)] if len(runs) < len(wanted) else max(
                (k for k in free if k <= gap), default=min(free))
            if n not in free:
                break
            rest, rank, count, start = take(n, most)
            if count < most:
                for k, (length, (r, at, _, s)) in enumerate(runs):
                    give(length, (r, at + count, most - count, s))
                    runs[k] = (length, (r, at, count, s))
                most = count
            if n > gap:
                give(n - gap, (rest, rank, count, start + gap))
            runs.append((min(n, gap), (rest, rank, count, start)))
            gap -= min(n, gap)
            if gap and not free and most > 1:  # only copies of this very sequence are left to fill it with
                half = most // 2
                for k, (length, (r, at, c, s)) in enumerate(runs):
                    give(length, (r, at + half, c - half, s))
                    runs[k] = (length, (r, at, half, s))
                most = half
        if len(runs) < len(wanted):
            for length, run in runs:
                give(length, run)
            return 0
        offset = 0
        for length, (rest, rank, count, start) in runs:
            plan.append((rest, rank, count, start, length, sequences, offset))
            offset += length
        sequences += most
        return most

    small = np.arange(1, window // 2 + 1)
    third = (window - small) // 2
    patterns = np.unique(np.sort(np.concatenate([
        np.stack([0 * small, small, window - small], 1),
        np.stack([small, small, window - 2 * small], 1)[:-1],
        np.stack([small, third, window - small - third], 1)]), axis=1), axis=0)
    repeats = np.floor(fill_counts(np.asarray(histogram, float), patterns)).astype(int)
    for k in np.argsort(-repeats, kind="stable"):
        wanted, left = [int(n) for n in patterns[k] if n], int(repeats[k])
        while left > 0 and (done := fill(wanted, left)):
            left -= done
    while free:
        fill([], max(run[2] for run in free[max(free)]))
    return plan, sequences


def _tokens(ids: str, start: Column, length: Column) -> Column:
    """``length`` tokens of a binary column of 32-bit ids."""
    return F.substring(F.col(ids), (start * 4 + 1).cast("int"), (length * 4).cast("int"))


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's tokens.  Every token lies in one piece, and the
    pieces of a sequence follow each other from offset 0.  Rows that repeat a
    doc_id are packed as documents of their own.
    """
    spark = docs.sparkSession
    rows = stored(tokenised(docs, vocabulary), "tokens")
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rests = (rows.withColumn("rest", F.col("tokens") % window).where("rest > 0")
             .select("doc_id", "tokens", "rest", F.xxhash64("ids").alias("check"),
                     F.pmod(F.xxhash64("doc_id", "ids"), F.lit(salts)).alias("salt"),
                     _tokens("ids", F.col("tokens") - F.col("rest"), F.col("rest")).alias("ids")))

    sizes = rests.groupBy("rest", "salt").count()
    histogram = np.zeros(window, np.int64)
    for rest, count in sizes.groupBy("rest").agg(F.sum("count")).collect():
        histogram[rest] = count
    plan, sequences = plan_sequences(histogram, window)
    places = F.broadcast(spark.createDataFrame(
        plan or [(0,) * 7], "rest long, first long, places long, part long, length long, sequence long, offset long"))

    before = Window.partitionBy("rest").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("rest", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("rest", "salt").orderBy("doc_id", "check")
    placed = (rests.withColumn("place", F.row_number().over(order) - 1).join(sizes, ["rest", "salt"])
              .withColumn("place", F.col("place") + F.col("before")).join(places, "rest")
              .where("place >= first AND place < first + places")
              .select("doc_id", (F.col("tokens") - F.col("rest") + F.col("part")).alias("start"), "length",
                      _tokens("ids", F.col("part"), F.col("length")).alias("ids"), F.col("tokens").alias("doc_tokens"),
                      (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset"))
    full = (rows.where(F.col("tokens") >= window)
            .withColumn("start", F.explode(F.expr(f"sequence(0L, tokens - {window}, {window}L)")))
            .select("doc_id", "start", F.lit(window).cast("long").alias("length"),
                    _tokens("ids", F.col("start"), F.lit(window)).alias("ids"), F.col("tokens").alias("doc_tokens"),
                    (F.monotonically_increasing_id() + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    return placed.union(full)
