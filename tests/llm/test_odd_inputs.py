"""Passages in many documents, rows without an id, long white space, empty tables."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest

from corpus_pipeline import drop_benchmark_leaks
from geopanel.llm.fingerprints import fingerprint_edits
from geopanel.llm.html_text import visible_text
from geopanel.llm.jaccard_join import jaccard_components
from geopanel.llm.jobs import document_toxicity
from geopanel.llm.packing import pack
from geopanel.llm.toxicity import fit_ftrl


def shingles(text: str) -> set[tuple[str, ...]]:
    found = text.split()
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))}


def test_a_passage_in_a_third_of_all_documents(spark):
    """Invented documents: a third share a passage, and some of these are near copies too."""
    rng = random.Random(6)
    passage = " ".join(str(rng.randrange(9999)) for _ in range(80))
    docs = []
    for k in range(450):
        own = [str(rng.randrange(99_999)) for _ in range(rng.choice((8, 14, 25, 60, 2500)))]
        docs.append((k, " ".join(own) + (" " + passage if k % 3 == 0 else "")))
    docs += [(1000 + k, docs[3 * k][1] + " end" * (k % 9)) for k in range(60)]
    docs += [(2000 + k, docs[0][1]) for k in range(40)]
    sets = {k: shingles(t) for k, t in docs}
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = jaccard_components(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == group
    assert len(set(group.values())) < 450


def test_leaks_without_a_doc_id_go(spark, tmp_path):
    item = "seven quick foxes jump over nine lazy dogs at dawn"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} again"), (None, "clean"), (5, item), (5, "also clean"), (6, None)],
                                 "doc_id long, text string")
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] or "" for r in kept) == ["", "also clean", "clean"]


def test_long_white_space_is_packed_as_the_library_counts_it(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    text = "a" + " " * 1_000_000 + "b"
    ids = np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids + [0], "<u4")
    pieces = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary).collect()
    assert sum(p["length"] for p in pieces) == len(ids)
    assert all(zlib.crc32(p["ids"]) == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in pieces)


@pytest.mark.parametrize("parts", [1, 8])
def test_fingerprints_of_few_rows(spark, parts):
    docs = spark.createDataFrame([(2, "a b c d e f"), (1, "a b c d e f"), (3, "u v w x y z")], "doc_id long, text string")
    assert fingerprint_edits(docs.limit(0), parts).count() == 0
    got = {r["doc_id"]: r for r in fingerprint_edits(docs, parts).collect()}
    assert got[1]["fingerprint"] == got[2]["fingerprint"] != got[3]["fingerprint"]
    assert got[1]["near_next"] == 1 and got[2]["near_next"] < 0.2 and got[3]["near_next"] < 0.2


def plain_ftrl(rows: list[set[int]], labels: list[int], alpha: float, l1: float) -> dict[int, float]:
    """The same updates, one coordinate at a time; None is the intercept."""
    z, n = {}, {}

    def weight(f):
        value = z.get(f, 0.0)
        return 0.0 if abs(value) <= l1 else -(value - np.sign(value) * l1) * alpha / (1 + np.sqrt(n[f]))

    for turn in range(10):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            held = [*rows[k], None]
            w = {f: weight(f) for f in held}
            g = 1 / (1 + np.exp(-sum(w.values()))) - labels[k]
            for f in held:
                before = n.get(f, 0.0)
                z[f] = z.get(f, 0.0) + g - (np.sqrt(before + g * g) - np.sqrt(before)) / alpha * w[f]
                n[f] = before + g * g
    return {f: weight(f) for f in z if f is not None and weight(f)}


def test_toxicity_model_equals_plain_updates():
    rng = random.Random(2)
    rows = [{rng.randrange(1, 40) for _ in range(6)} | ({50, 51} if k % 3 == 0 else set()) for k in range(120)]
    labels = [int(k % 3 == 0) for k in range(120)]
    model = fit_ftrl([np.array(sorted(r), np.uint64) for r in rows], np.array(labels), alpha=1.0, l1=2.0)
    want = plain_ftrl(rows, labels, 1.0, 2.0)
    assert dict(zip(model.features.tolist(), model.weights)) == pytest.approx(want)
    assert model.weights[model.features == 50] > 0


def test_toxicity_never_learns_from_held_out_rows(spark, tmp_path):
    """Made-up texts whose toxic word occurs only in the held-out fold."""
    fold = {k: zlib.crc32(str(k).encode()) % 3 for k in range(300)}
    rows = [(k, f"plain words number{k % 7} " + ("vile" if k % 2 and fold[k] == 1 else "foul" if k % 2 else "fine")) for k in fold]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, k % 2) for k in fold], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in document_toxicity(spark, str(tmp_path)).collect()}
    assert {k: r["held_out"] for k, r in got.items()} == {k: f == 1 for k, f in fold.items()}
    assert all(r["predicted"] == (k % 2 if fold[k] != 1 else 0) for k, r in got.items())


def test_stray_quotes_lose_no_text():
    assert visible_text("<p title=don't>Hello</p><p>it's here</p><p>z</p>").split() == ["Hello", "it's", "here", "z"]
    assert visible_text('<a href="x"">Text</a> and <a href="y">More</a>') == "Text and More"
    assert visible_text("<p title='a > b'>one</p> <b x = \"c>d\">two</b>").split() == ["one", "two"]
    assert visible_text("seen <!-- not > seen") == "seen"


@pytest.mark.parametrize("page", ["<a " * 60_000, "<div>" * 8_000 + "</p>" * 8_000, "<span>" * 8_000 + "<li>" * 8_000, "<a b='" * 60_000])
def test_time_grows_with_the_length_of_a_page(page):
    start = time.process_time()
    visible_text(page)
    assert time.process_time() - start < 5
