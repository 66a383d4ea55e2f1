"""Mined phrases against a version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from geopanel.llm.collocations import collocations


def plain(rows: list[tuple[str | None, str | None]], support: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in candidates.items():
            inside = any(100 * b >= 80 * a for q, b in candidates.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented texts in three languages with set phrases and odd rows."""
    rng = random.Random(4)
    out: list[tuple[str | None, str | None]] = [("en", None), (None, ""), (None, "a b" * 3), ("xx", " ., "), ("fr", "É É É É")]
    for lang, size in (("en", 400), ("fr", 60), (None, 25)):
        words = [f"{lang}{k}" for k in range(40)] + ["É", "ß|", "Ab"]
        phrases = [" ".join(rng.choices(words, k=n)) for n in (2, 3, 4, 4)]
        for _ in range(size):
            parts = [rng.choice(words + phrases * 3) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ; "]) for _ in range(50)]
            out.append((lang, "".join(parts)))
    out.append(("en", "same " * 20_000))
    return out


@pytest.mark.parametrize("shard", [500, 20_000, 1 << 20])
def test_phrases_equal_those_of_full_counts(spark, rows, shard):
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, count int, phrase string").repartition(4)
    got = collocations(docs, top=150, shard=shard)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain(rows, 30, 150)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == want


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", None), (None, " ")], "lang string, text string")).count() == 0
