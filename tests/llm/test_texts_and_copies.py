"""Word hashes, near-duplicate groups, leaked passages and fingerprints against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from mirrorlog.llm.components import connected_components
from mirrorlog.llm.decontamination import leaked_items, tiles
from mirrorlog.llm.fingerprints import GRAM, WINDOW, compare_fingerprints, winnow
from mirrorlog.llm.near_dedup import link_sets, minhash, near_duplicates
from mirrorlog.llm.texts import mix, pieces, shingle_hashes, word_hashes

ODD_TEXTS = [None, "", " \n\t", "one", "One", "a b c d e f", "A B\tC D\nE F", "é É 日本 😀 x y", "x " * 5000]


def shingles(text: str | None) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", folded)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_shingle_hashes_count_like_plain_shingles():
    for row, data, offsets in pieces(pa.array(ODD_TEXTS), limit=20):
        hashes, bounds, _ = shingle_hashes(*word_hashes(data, offsets))
        for i in range(len(offsets) - 1):
            assert len(np.unique(hashes[bounds[i] : bounds[i + 1]])) == len(shingles(ODD_TEXTS[row + i]))


def plain_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
                if linked and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 90))] for _ in range(12)]
    texts = dict(enumerate(ODD_TEXTS))
    for words in base * 8:
        edited = [w if rng.random() > 0.02 else f"e{rng.randrange(99)}" for w in words]
        texts[len(texts)] = " ".join(edited)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string").repartition(4)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates(docs.limit(0)).count() == 0
    twice = near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")).collect()
    assert [(r.component_id, r.kept) for r in twice if r.doc_id == 1] == [(1, True)] * 2 and len(twice) == 3


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    for _ in range(20):
        core = rng.integers(0, 60, 40)
        sets = [np.unique(np.where(rng.random(40) < 0.12, rng.integers(60, 999, 40), core)).astype(np.uint64) for _ in range(40)]
        bounds = np.cumsum([0, *map(len, sets)])
        links = link_sets(np.arange(40), np.concatenate(sets), bounds, minhash(mix(np.concatenate(sets)), bounds))
        similar = [(a, b) for a in range(40) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]

        def roots(pairs):
            root = list(range(40))
            for _ in range(40):
                for a, b in pairs:
                    root[a] = root[b] = min(root[a], root[b])
            return root

        assert roots(links) == roots(similar) and set(links) <= {p for a, b in similar for p in ((a, b), (b, a))}


def test_loosely_similar_texts_are_told_apart(spark):
    """A family of pages with one template: 60 pages that share half their words, each with a copy and a near copy."""
    template, rows = " ".join(f"menu{i}" for i in range(100)), []
    for page in range(60):
        own = [f"p{page}w{i}" for i in range(100)]
        rows += [template + " " + " ".join(own)] * 2 + [template + " " + " ".join([*own[:-1], "edited"])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {i: i - i % 3 for i in range(180)}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_reordered_passages_are_leaks_and_others_are_not(spark):
    item = " ".join(f"word{i}" for i in range(40))
    halves = item.split()[20:] + ["between"] + item.split()[:20]
    docs = [(1, "x y " + item + " z"), (2, "X, " + ". ".join(halves).upper()), (3, " ".join(item.split()[:15])), (4, None), (5, ""), (None, item)]
    benchmark = [(7, item), (7, item), (8, "too short"), (9, None), (None, item)]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.covered, len(r.tiles)) for r in found} == {(1, 7, 40, 1), (2, 7, 40, 2)}


def test_tiles_never_overlap_and_take_the_longest_first():
    # Seeds of a ten-word match and of a seven-word match that share three words of the item.
    long, short = np.arange(6), np.arange(3)
    found = tiles(np.concatenate((long, 50 + short)), np.concatenate((long, 7 + short)))
    assert found[0] == (0, 0, 10) and len(found) == 1


def test_winnowing_keeps_the_rightmost_minimum():
    rng = np.random.default_rng(0)
    for _ in range(100):
        hashes, window = rng.integers(0, 6, rng.integers(0, 80)).astype(np.uint64) << np.uint64(40), int(rng.integers(1, 20))
        plain = set()
        for i in range(max(len(hashes) - window + 1, 1) if len(hashes) else 0):
            part = hashes[i : i + window]
            plain.add(i + len(part) - 1 - int(np.argmin(part[::-1])))
        assert set(winnow(hashes, window).tolist()) == plain


def test_a_long_shared_passage_is_always_met(spark):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdé 日") for _ in range(n))  # noise that the test makes up
    shared = letters(GRAM + WINDOW - 1)
    rows = [(i, letters(200) + shared + letters(300), letters(77) + shared) for i in range(30)] + [(90, None, ""), (91, "ab", "ab"), (92, "ab", None)]
    found = {r.doc_id: r for r in compare_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string"), ["other"]).collect()}
    assert all(found[i].other_likeness > 0 for i in range(30))
    assert [found[i].other_likeness for i in (90, 91, 92)] == [1.0, 1.0, 0.0]
    assert found[91].fingerprint == found[91].other_fingerprint and found[90].fingerprint == ""


def test_short_texts_that_keep_half_are_told_from_unrelated_ones(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrst uvwxyz") for _ in range(n))  # noise that the test makes up
    rows = []
    for n in range(40, 161):
        text = letters(n)
        rows.append((n, text, text[: n - n // 2] + letters(n // 2), letters(n)))
    found = compare_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string"), ["edited", "next"]).collect()
    assert len(found) == 121 and all(r.edited_likeness > 0 and r.next_likeness == 0 for r in found)
