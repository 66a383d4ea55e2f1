"""The text operators on small made-up rows, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from geopanel.llm import jaccard_join
from geopanel.llm.decontaminate import contaminated
from geopanel.llm.fingerprints import fingerprint_edits
from geopanel.llm.html_text import visible_text
from geopanel.llm.jaccard_join import jaccard_components
from geopanel.llm.jobs import document_shards
from geopanel.llm.language import learn_profiles, predict_language
from geopanel.llm.licences import licences
from geopanel.llm.packing import pack, plan_sequences
from geopanel.llm.sharding import balanced_shards
from geopanel.llm.tables import sampled_ids, stored
from geopanel.llm.token_counts import token_counts
from geopanel.llm.toxicity import score_toxicity, train


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Invented texts: groups of near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    out: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE two"), (5, "one"),
                                         (6, " ".join(words(rng, 30_000)))]
    passage = words(rng, 30)
    for size in (8, 40, 90, 160, 400):
        base = words(rng, size)
        for k in range(12):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + size // 40)):
                text[rng.randrange(size)] = "edit" + str(rng.random())
            out.append((len(out), " ".join(text + (passage if k % 2 else []))))
        out += [(len(out) + k, " ".join(words(rng, size // 4) + passage)) for k in range(6)]
    return out


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = (text or "").lower().split()
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, 1, "x", 0.5) for k, t in rows],
                                 "doc_id long, text string, keys int, link string, score double")


def test_components_equal_brute_force(spark, rows):
    sets = {k: shingles(t) for k, t in rows}
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(frame(spark, rows)).collect()}
    assert got == {k: (len(s), root(k)) for k, s in sets.items()}
    assert jaccard_components(frame(spark, [])).count() == 0


def test_large_groups_of_near_copies_are_not_compared_in_pairs(spark, monkeypatch):
    """Made-up copies that link with each other, but not with the first documents of their group."""
    rng = random.Random(8)
    base = words(rng, 124)
    docs = []
    for k in range(320):
        text = list(base)
        for part in range(3 if k < 20 else 1):
            text[rng.randrange(5, 35) + 40 * part if k < 20 else rng.randrange(5, 119)] = f"edit{k}"
        docs.append((k, " ".join(text)))
    links = []

    def counted(df, name):
        table = stored(df, name)
        if name == "links":
            links.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    found = {r.doc_id: r.component_id for r in jaccard_components(frame(spark, docs)).collect()}
    assert len({found[k] for k in range(20, 320)}) == 1
    assert 0 < sum(links) < 40 * len(docs)


def test_repeated_and_unnamed_rows_are_near_duplicates_too(spark, rows):
    a, b, c, d = (" ".join(words(random.Random(k), 30)) for k in range(4))
    docs = frame(spark, [(3, a), (1, a), (1, a), (None, a), (None, b), (None, b), (5, c), (5, d), (6, None), (None, "")])
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(k or 0 for k, _ in kept) == [0, 0, 1, 5, 6]
    assert {(1, a), (None, b), (6, None), (None, "")} < set(kept)


def test_contained_items_equal_brute_force(spark, rows):
    rng = random.Random(6)
    text = dict(rows)[6].split()
    items = [(k, " ".join(text[k * 50:k * 50 + 10 + k])) for k in range(20)]
    items += [(20, None), (21, ""), (22, "one two"), (23, " ".join(words(rng, 20)))]
    docs = [*rows, (900, "Intro: " + ", ".join(text[50:61]).upper() + ". End")]
    expected = {(d, i): len(shingles(x) & s) / len(shingles(x)) for d, t in docs for i, x in items
                if (s := shingles((t or "").replace(",", "").replace(".", "").replace(":", ""))) and shingles(x)
                and len(shingles(x) & s) >= 0.8 * len(shingles(x))}
    found = contaminated(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == expected
    assert len(expected) > 20


def test_short_items_inside_longer_documents(spark):
    docs = frame(spark, [(1, "So, what is love? Nobody knows for sure"), (2, "What is love"), (3, "is love what it seems to be"), (4, "love")])
    items = spark.createDataFrame([(1, "What is love?"), (2, "love"), (3, "nobody knows for sure then")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (4, 2)}


def test_language_and_toxicity(spark):
    """Invented sentences in two languages; 'grok' marks the made-up toxic ones."""
    rng = random.Random(7)
    known = {"aa": ["the", "with", "thing", "that"], "bb": ["über", "nicht", "schon", "zwei"]}
    rows = [(k, " ".join(rng.choices(known[lang], k=20) + ["grok"] * (k % 4 == 0)), lang, int(k % 4 == 0))
            for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(900, None), (901, "12 !"), (902, ""), (903, "the thing " * 20_000)], "doc_id long, text string")
    profiles = learn_profiles(docs.where("doc_id < 100"))
    right = predict_language(docs.where("doc_id >= 100"), profiles).where("lang_pred = lang").count()
    assert right >= 98
    assert {r.doc_id: r.lang_pred for r in predict_language(odd, profiles).collect()} == {
        900: "und", 901: "und", 902: "und", 903: "aa"}
    assert {r.lang_pred for r in predict_language(odd, {}).collect()} == {"und"}
    model = train(docs.where("doc_id < 100").drop("toxic"), docs)
    scored = score_toxicity(docs.where("doc_id >= 100"), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert all(0 <= r.toxicity < 0.5 for r in score_toxicity(odd, model).collect())
    assert {r.toxicity for r in score_toxicity(odd, train(docs.limit(0), docs)).collect()} == {0.5}


def test_shards(spark):
    rows = [(k, "hot" if k % 3 == 0 else str(k // 4) if k % 2 else None) for k in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, link string")
    shards = defaultdict(list)
    for r in balanced_shards(docs.select("doc_id"), docs).collect():
        shards[r.shard].append(r.slot)
    assert sorted(map(len, shards.values())) == [125] * 5 + [126] * 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert balanced_shards(docs.limit(0).select("doc_id"), docs.limit(0)).count() == 0


def test_every_row_gets_one_place_in_a_shard(spark, tmp_path):
    ids = [None, None, 7, 7, 7, *range(100, 195)]
    frame(spark, [(k, f"text {n}") for n, k in enumerate(ids)]).write.parquet(str(tmp_path / "documents.parquet"))
    placed = document_shards(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in placed) == sorted(k or 0 for k in ids)
    assert len({r.text_crc32 for r in placed}) == len({(r.shard, r.slot) for r in placed}) == 100
    assert all(0 <= r.slot < 13 for r in placed)


def vocabulary(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_tokens_equal_the_library(spark, rows):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    odd = ["".join(rng.choices("aaab'sS tT\n.,!é́ΣσİIß1½_日👍<|endoftext|>", k=rng.randrange(40))) for _ in range(500)]
    rows = [*rows, *((1000 + k, text) for k, text in enumerate([*odd, "a<|endoftext|>b", "aaaa" * 500]))]
    exact = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    expected = {k: len(exact.encode(t or "", add_special_tokens=False).ids) for k, t in rows}
    got = {r.doc_id: r.n_tokens for r in token_counts(frame(spark, rows), vocabulary("word_bpe_49k.json")).collect()}
    assert got == expected

    exact = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    ids = {k: np.array(exact.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for k, t in rows}
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in pack(frame(spark, rows), vocabulary("byte_bpe_50k.json")).collect():
        assert zlib.crc32(r.ids) == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        whole[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces, size in [*((p, len(ids[k])) for k, p in whole.items()), *((p, None) for p in sequences.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == size if size else at <= 1024
    assert whole.keys() == ids.keys()


def test_one_length_fills_its_sequences():
    histogram = np.zeros(1024, int)
    histogram[600] = 10_000
    plan, sequences = plan_sequences(histogram)
    assert sum(row[2] * row[4] for row in plan) == 6_000_000
    assert sequences * 1024 < 6_000_000 * 1.01


def test_fingerprints(spark, rows):
    order = sorted(rows)
    got = {r.doc_id: r for r in fingerprint_edits(frame(spark, rows), 5).collect()}
    assert len(got) == len(rows)
    for (k, a), (_, b) in zip(order, order[1:] + order[:1]):
        a, b = a or "", b or ""
        edited = a[:len(a) - len(a) // 4] + b[:len(a) // 4]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        x, y = shingles(a), shingles(edited)
        assert abs(got[k].near_edited - (len(x & y) / len(x | y) if x | y else 1)) < 0.2


def test_licences(spark):
    docs = frame(spark, [(1, "Some words.\nReleased under the MIT License.\nMore"), (2, None), (3, "mit"), (4, ""),
                         (5, "licensed  under THE apache license version 2.0"), (6, "A licence to sing under the moon")])
    assert {(r.doc_id, r.licence) for r in licences(docs).collect()} == {(1, "MIT"), (5, "Apache-2.0")}


def test_licences_among_other_words(spark):
    """Licence wording inside made-up documents."""
    filler = " ".join(words(random.Random(3), 300))
    gpl = "The GNU General Public License is a free, copyleft license for software and other kinds of works."
    commons = "Creative Commons Attribution-ShareAlike 4.0 International"
    docs = frame(spark, [
        (1, "Copyright 2024 Example. Licensed under the MIT License."),
        (2, f"{filler} Copyright Example. All rights reserved. {filler} released under the Apache License 2.0, {filler}"),
        (3, f"{filler} Preamble {gpl} {filler}"),
        (4, f"{filler} This work is licensed under the {commons} License. {filler}"),
        (5, f"{filler} agree to be bound by the terms and conditions of this {commons} Public License {filler}"),
        (6, f"{filler} This project is licensed under the terms of the contract {filler}"),
        (7, f"{filler} licensed under the"), (8, f"{filler} the GNU Lesser General Public License, Version 2.1, {filler}"),
        (9, f"{filler} By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
            f"conditions of this {commons} Public License (\"Public License\"). {filler}")])
    found = {(r.doc_id, r.licence): r.matched for r in licences(docs).collect()}
    assert set(found) == {(1, "MIT"), (2, "All rights reserved"), (2, "Apache-2.0"), (3, "GPL-3.0"), (4, "CC-BY-SA-4.0"),
                          (9, "CC-BY-SA-4.0")}
    assert found[1, "MIT"] == "Licensed under the MIT License." and found[3, "GPL-3.0"] == gpl


def test_visible_text():
    page = ("<title>no</title><style>p{}</style><h1>Head</h1><p>One &amp; <b>two</b><p>Three<div hidden>no<p>no</div>"
            "<ul><li>a<li>b</ul><ol start=3><li>c</ol><table><tr><td>x<td>yy<tr><td>long<td>z</table><script>no('</p>')</script>")
    assert visible_text(page) == ("Head\n\nOne & two\n\nThree\n\n- a\n- b\n\n3. c\n\nx     yy\nlong  z")
    assert visible_text(None) == visible_text("") == visible_text("<div>") == ""
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_blocks_inside_inline_elements_show():
    assert visible_text("<div><a href=x><h3>Title</h3><p>Text</p></a></div>") == "Title\n\nText"
    assert visible_text("<span>a<table><tr><td>x<td>yy<tr><td>long<td>z</table>b</span>c") == "a\n\nx     yy\nlong  z\n\nbc"
    assert visible_text("<div><b>open<p>one</p><p>two</p></div>after") == "open\n\none\n\ntwo\nafter"
    assert visible_text("<div><i>before<hr>after</i></div>") == "before\nafter"
    assert visible_text("<menu><li>a<li><a><p>b</p></a></menu>") == "- a\n- b"


def test_only_hidden_elements_are_left_out():
    assert visible_text('<p title="a hidden gem">One<p class="nav hidden md:flex">two<p data-hidden=1>three') == "One\n\ntwo\n\nthree"
    assert visible_text('<p hidden>a<p HIDDEN="">b<p style="color: red; display: none">c<p>d') == "d"
    assert visible_text("<head><title>T</title><p>Text") == visible_text("<head><meta charset=x>Text") == "Text"
    assert visible_text("<label>Name <textarea>a &amp; b</textarea></label><select><optgroup label=G><option>Red<option>Blue"
                        "</select>") == "Name\na & b\nG\nRed\nBlue"


def test_visible_again_inside_an_invisible_element():
    assert visible_text('<div style="visibility:hidden">a <b style="Visibility: visible">b</b> c<p style="visibility:visible">d</div>') == "b\n\nd"
    assert visible_text('<p style="display:none">a<b style="visibility:visible">b</b><p>c') == "c"
    assert visible_text('<ol><li style="visibility:hidden">a<li>b</ol>') == "2. b"


def test_cells_across_columns_line_up():
    page = "<table><tr><th colspan=2>{}<th>C<tr><td>a<td>b<td>c<tr><td>aaa<td colspan=0>bb<td>d</table>"
    assert visible_text(page.format("Head")) == "Head     C\na    b   c\naaa  bb  d"
    assert visible_text(page.format("A long head")) == "A long head  C\na    b       c\naaa  bb      d"
    assert visible_text("<table><tr><td colspan=999999999>a<td>b<tr><td colspan=x>c<td>d</table>") == "a     b\nc  d"


def test_preformatted_text_keeps_white_space():
    code = "def f():\n    return 1\n\n\nf()"
    assert visible_text(f"<pre><code>{code}\n</code></pre>") == code
    assert visible_text("<pre>\n<span>if</span>  x:\r\n    <b><i>y</i></b><br><br>  z</pre>w  w") == "if  x:\n    y\n\n  z\n\nw w"
    assert visible_text("<textarea>a\n  b</textarea>") == "a\n  b"


def test_sampled_ids_are_those_of_lowest_hash(spark):
    rows = spark.range(30000).selectExpr("id as doc_id", "if(id % 100 = 0, 'rare', 'common') as label")
    got = {r[0] for r in sampled_ids(rows, "label", 500).collect()}
    hashed = sorted(rows.selectExpr("label", "xxhash64(doc_id)", "doc_id").collect())
    want = [r[2] for r in hashed if r[0] == "rare"] + [r[2] for r in hashed if r[0] == "common"][:500]
    assert got == set(want) and len(want) == 800
