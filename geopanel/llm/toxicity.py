"""Toxicity scores from a sparse logistic regression on hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word skipped of
the whole text, as 64-bit hashes.  The model is fitted by FTRL-proximal
updates: each feature has its own learning rate, and the L1 term keeps the
weight of uninformative features at exactly zero, so what is sent to the
executors is a short list of hashes and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.shingles import NOT_ALNUM, chunks, mix, word_hashes
from geopanel.llm.tables import sampled_ids, stored

SAMPLE_ROWS = 3000  # labelled documents of each label read for the fit, at most


@dataclass(frozen=True)
class Model:
    """Feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, feature hashes, row of each feature) for parts of a
    batch; a feature may repeat."""
    for first, offsets, data in chunks(texts):
        words, starts = word_hashes(offsets, data, NOT_ALNUM)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
        found, rows = [words], [row]
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
            rows.append(row[gap:][same])
        yield first, len(offsets) - 1, np.concatenate(found), np.concatenate(rows)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 3.0, beta: float = 1.0, l1: float = 5.0,
             l2: float = 0.0, passes: int = 10) -> Model:
    """Fit on the distinct feature hashes of each row.

    Features of a single row say nothing about other texts and are left out.
    """
    everything = np.sort(np.concatenate([np.zeros(0, np.uint64), *rows]))
    known = np.unique(everything[1:][everything[1:] == everything[:-1]])
    ids = []
    for row in rows:
        at = np.searchsorted(known, row)
        held = np.append(known, np.uint64(0))[at] == row
        ids.append(np.append(at[held & (at < len(known))], len(known)))  # the last is the intercept
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            at = ids[k]
            w, seen = weights(z[at], n[at]), n[at]
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[at] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / alpha * w
            n[at] = seen + g * g
    w = weights(z, n)
    used = np.flatnonzero(w[:-1])
    return Model(known[used], w[used], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on the (doc_id, text) rows of ``docs`` that have a (doc_id, toxic) row
    in ``labels``: up to ``sample_rows`` of each label, chosen by a hash of doc_id.

    The sample is drawn from ids and labels alone, so only its texts are read.
    The intercept is then set to the odds of all labelled rows, which makes
    scores probabilities whatever the size of the sample.  Without rows of both
    labels every score is the share of toxic rows, 0.5 if there are none.
    """
    labelled = docs.select("doc_id").join(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "doc_id")
    counts = {int(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0 if toxic == clean else 30.0 if toxic else -30.0)
    chosen = stored(labelled.join(F.broadcast(sampled_ids(labelled, "toxic", sample_rows)), "doc_id").distinct(), "sample")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, rows, hashes, row in features(batch.column(2)):
                cuts = np.searchsorted(order := np.sort(row), np.arange(rows + 1))
                hashes = hashes[np.argsort(row, kind="stable")]
                found += [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                  ["doc_id", "toxic", "features"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
              .mapInArrow(extract, "doc_id long, toxic int, features binary"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("doc_id", "ascending")])
        labels = table["toxic"].to_numpy()
        model = fit_ftrl([np.frombuffer(x.as_py(), np.uint64) for x in table["features"]], labels)
        odds = labels.sum() / (len(labels) - labels.sum())
        yield pa.record_batch({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()],
                               "intercept": [model.intercept + np.log(toxic / clean / odds)]})

    row = sample.repartition(1).mapInArrow(fit, "features binary, weights binary, intercept double").first()
    return Model(np.frombuffer(row[0], np.uint64), np.frombuffer(row[1]), row[2])


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; an empty or null text has only the intercept."""
    total = np.full(len(texts), model.intercept)
    likely = np.zeros(1 << 16, bool)
    likely[model.features >> np.uint64(48)] = True
    for first, rows, hashes, row in features(texts):
        hit = likely[hashes >> np.uint64(48)]
        hashes, row = hashes[hit], row[hit]
        at = np.searchsorted(model.features, hashes)
        at[at == len(model.features)] = 0
        hit = model.features[at] == hashes if len(hashes) else np.zeros(0, bool)
        once = np.unique(row[hit] * np.int64(len(model.features)) + at[hit])  # a feature counts once in a text
        total[first:first + rows] += np.bincount(once // max(1, len(model.features)), minlength=rows,
                                                 weights=model.weights[once % max(1, len(model.features))])
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (any columns, ``text`` among them) with ``toxicity``, 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [k for k, name in enumerate(batch.schema.names) if name != "toxicity"]
            yield pa.record_batch([*(batch.column(k) for k in kept), pa.array(score_texts(sent.value, batch.column("text")))],
                                  [*(batch.schema.names[k] for k in kept), "toxicity"])

    return docs.mapInArrow(score, docs.drop("toxicity").withColumn("toxicity", F.lit(0.0)).schema)
