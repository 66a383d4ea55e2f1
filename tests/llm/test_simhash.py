"""Fingerprint groups against a version that compares every pair."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from geopanel.llm.simhash import ball, fingerprint, simhash_components


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace(
        "\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: near copies in chains, exact copies and odd rows."""
    rng = random.Random(3)
    out: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three", "É b c d e", "É b c d e"]
    for size in (30, 200, 1500):
        for _ in range(4):
            text = [str(rng.randrange(10_000)) for _ in range(size)]
            for _ in range(25):
                text[rng.randrange(size)] = "edit" + str(rng.random())
                out.append(" ".join(text))
    out.append(" ".join(str(rng.randrange(50)) for _ in range(70_000)))
    return out


def test_fingerprint_equals_a_plain_count_of_votes(texts):
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_ball_holds_every_value_within_the_radius():
    assert len(ball(2)) == len(set(ball(2).tolist())) == 1 + 64 + 64 * 63 // 2
    assert set(ball(1, 0b101).tolist()) == {0, 1, 4}


def test_groups_equal_those_of_all_pairs(spark, texts):
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in zip(order, texts)],
                                 "doc_id long, text string, print string, value int").repartition(5)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_components(docs).collect()}
    prints = dict(zip(order, map(plain_fingerprint, texts)))
    group = {k: k for k in prints}
    while True:
        after = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if after == group:
            break
        group = after
    assert len(set(group.values())) < len(group) - 50  # there are groups to find
    assert any(0 < (prints[a] ^ prints[b]).bit_count() == 4 for a in prints for b in prints)
    assert got == {k: (prints[k], group[k]) for k in prints}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_components(spark.createDataFrame([], schema)).count() == 0
    rows = simhash_components(spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (None, "c")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]
