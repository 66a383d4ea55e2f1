"""Token counts of whole texts under a word-level BPE vocabulary.

Texts are split into pre-tokens, and every distinct pre-token is merged once.
The merges of a batch run together on ragged numpy arrays: in each step every
sequence applies its own lowest-ranked pair at all of its places, until no
sequence has a pair left in the merge table.  The symbols that survive are the
tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 256  # texts split at a time
REMEMBERED = 200_000  # pre-tokens whose counts a worker keeps
NONE = np.int64(1 << 40)  # rank of a pair that never merges


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(k) if k in plain else chr(next(rest)) for k in range(256)]


class Merger:
    """Pre-tokeniser and merge table read from a tokenizer's JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        special = [re.escape(x["content"]) for x in spec["added_tokens"]]
        self.special = re.compile("|".join(special) if special else r"(?!)")
        symbols = byte_symbols()
        self.inner = np.array([vocab[x] for x in symbols], np.int64)
        self.last = np.array([vocab[x + end] for x in symbols], np.int64)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, int] = {}

    def merged_lengths(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty pre-token."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, word = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last[data[ends]]
        done = np.zeros(len(words), np.int64)
        while len(ids):
            rank = np.full(len(ids), NONE)  # of the pair that begins at each symbol
            pair = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank[:-1] = np.where((self.keys[at] == pair) & (word[1:] == word[:-1]), self.ranks[at], NONE)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done += np.bincount(word[lowest == NONE], minlength=len(words))
            hit = (rank == lowest) & (rank < NONE)
            # Of overlapping places (a a a) every second one merges, from the left.
            places = np.flatnonzero(hit)
            first = np.concatenate([[True], np.diff(places) > 1]) if len(places) else np.zeros(0, bool)
            runs = np.arange(len(places)) - np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
            places = places[runs % 2 == 0]
            ids[places] = self.made[rank[places]]
            keep = lowest < NONE
            keep[places + 1] = False
            ids, word = ids[keep], word[keep]
        return done

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string is one token."""
        split, extra = [], []
        for text in texts:
            parts = self.special.split(text)
            extra.append(len(parts) - 1)
            found = []
            for part in parts:
                # Lower-case letter by letter: a sigma does not depend on its place in the word.
                found += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            split.append(found)
        new = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*split))
        if new:
            self.known.update(zip(new, self.merged_lengths([w.encode("utf-8", "replace") for w in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, found)) for n, found in zip(extra, split)]


@lru_cache(maxsize=2)
def _merger(text: str) -> Merger:
    return Merger(text)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) of every row.

    ``tokenizer_json`` is the content of the tokenizer's file.  A null text
    counts as empty: 0 bytes and 0 tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(sent.value)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(merger.count(part.column(2).to_pylist()), pa.int64())],
                                      ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        text.alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
