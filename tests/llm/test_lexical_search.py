"""Ranked search against a version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from geopanel.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]]) -> set[tuple[int, int, int, int]]:
    held = {k: Counter(terms(t)) for k, t in docs}
    n_docs, total = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        scores = {}
        for k, c in held.items():
            m = 25 + 75 * c.total() * n_docs // max(1, total)
            scores[k] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:10]
        out |= {(item, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    """Invented documents and items: common and rare words, copies, passages of items."""
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(3000)]
    odds = [1 / (k + 1) for k in range(3000)]

    def text(n):
        return " ".join(rng.choices(vocabulary, odds, k=n))

    items = [(k, text(rng.randrange(1, 40))) for k in range(60)]
    items += [(100, None), (101, ""), (102, "... !"), (103, "Zürich W1 w1,w1"), (104, "nowhere")]
    docs = [(k, text(rng.choice((3, 30, 300)))) for k in range(2500)]
    docs += [(3000 + k, text(20) + " " + items[k % 40][1] + " " + text(20)) for k in range(100)]
    docs += [(4000 + k, items[5][1]) for k in range(30)]  # ties
    docs += [(5000, None), (5001, ""), (5002, "--"), (5003, "zürich"), (5004, text(40_000))]
    rng.shuffle(docs)
    return docs, items


@pytest.mark.parametrize("bucket", [16, 1024])
def test_ranks_equal_those_of_all_scores(spark, tables, bucket):
    docs, items = tables
    got = ranked_documents(spark.createDataFrame([(k, t, 0, 0) for k, t in docs], "doc_id long, text string, size int, item int").repartition(3),
                           spark.createDataFrame(items + items[:3], "item_id int, text string"), bucket=bucket)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(docs, items))


def test_blocks_of_items_give_the_same_ranks(spark, tables):
    docs, items = tables[0][:300], tables[1][:7]
    got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), block=3)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(docs, items))


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id int, text string")
    assert ranked_documents(docs, items).count() == 0
    assert ranked_documents(spark.createDataFrame(tables[0][:9], docs.schema), items.limit(0)).count() == 0
    assert ranked_documents(docs, items.where("text is null")).count() == 0
