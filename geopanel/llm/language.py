"""Language identification by rank-order profiles of letter n-grams.

A profile lists a text's most frequent n-grams (one to three letters, words
padded by a gap) in order of frequency.  A document gets the language whose
profile is the least out of place: the sum, over the document's n-grams, of
how far each one's rank lies from its rank in the language, at most
``PROFILE`` each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.llm.tables import sampled_ids

PROFILE = 300  # n-grams in a profile
SAMPLE_ROWS = 2000  # labelled documents read for each language, at most

_letter: list[np.ndarray] = []


def _letters(text: str) -> np.ndarray:
    """Lower-case code points, with one 0 for each run of other characters."""
    if not _letter:
        _letter.append(np.array([chr(k).isalpha() for k in range(0x110000)]))
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letter[0][codes], codes, 0).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] | codes[:-1]) > 0])]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams, packed into 64 bits, and how often each occurs."""
    one = _letters(text)
    shift = np.uint64(21)
    two = one[:-1] << shift | one[1:]
    grams = np.sort(np.concatenate([one[one > 0], two, two[:-1] << shift | one[2:]]))
    if not len(grams) or not one.any():
        return grams[:0], np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; equal counts by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Profiles from (doc_id, text, lang) rows: those of up to ``sample_rows``
    documents of each language, chosen by a hash of doc_id."""
    labelled = labelled.where("lang is not null and text is not null")
    chosen = sampled_ids(labelled, "lang", sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = ngram_counts(text)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": grams.view(np.int64), "n": counts})

    totals = (labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
              .where(F.col("place") <= PROFILE).orderBy("lang", "place").toPandas())
    return {str(lang): rows["gram"].to_numpy().view(np.uint64) for lang, rows in totals.groupby("lang")}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` (any columns, ``text`` among them) with lang_pred and score.

    ``score`` is 1 for n-grams in exactly the language's order and 0 for none
    of its n-grams.  A text without a letter, a null, and every text when
    there is no profile get ``und`` and 0.  Equal distances go to the first
    language by name.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    places = np.full((len(grams) + 1, len(names)), 2 * PROFILE)
    for k, name in enumerate(names):
        places[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def judge(text: str | None) -> tuple[str, float]:
        own = ranked(*ngram_counts(text or ""))
        if not len(own) or not names:
            return "und", 0.0
        at = np.searchsorted(grams, own)
        at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
        away = np.minimum(np.abs(places[at] - np.arange(len(own))[:, None]), PROFILE).sum(axis=0)
        best = int(np.argmin(away))
        return names[best], 1 - float(away[best]) / (PROFILE * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py()) for x in batch.column("text")]
            kept = [k for k, name in enumerate(batch.schema.names) if name not in ("lang_pred", "score")]
            yield pa.record_batch([*(batch.column(k) for k in kept), pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.float64())],
                                  [*(batch.schema.names[k] for k in kept), "lang_pred", "score"])

    schema = docs.drop("lang_pred", "score").withColumns(
        {"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)
