"""Tokenizer alignment, SentencePiece ids and the divergence of sources against plain versions.

The odd texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mirrorlog.llm import alignment, divergence, sentence_pieces
from mirrorlog.operators.sinks import run_folder, write_table

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "▁", "é", "日本", "\x00", "\xa0", "　", "<s>", "<|endoftext|>", "<0x41>", "😀", "ing", "1", ".", "'s", " a", "ß", "\n\n "]


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    return [None, "", " ", "▁", "x" * 70_000, "word " * 20_000] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(3000)]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"ids": F.lit("x"), "block": F.lit(1)}).repartition(3)


def test_ids_and_texts_equal_the_library(spark, odd_texts, model):
    plain = SentencePieceProcessor(model_proto=model)
    found = sentence_pieces.decode_texts(sentence_pieces.encode_texts(rows(spark, odd_texts), model), model).collect()
    assert {r.doc_id: r.ids for r in found} == {i: plain.encode(t or "") for i, t in enumerate(odd_texts)}
    assert {r.doc_id: r.text for r in found} == {i: plain.decode(plain.encode(t or "")) for i, t in enumerate(odd_texts)}
    assert sentence_pieces.encode_texts(rows(spark, odd_texts).limit(0), model).count() == 0


def test_gallop_equals_a_binary_search():
    rng = np.random.default_rng(4)
    for _ in range(50):
        short, long = (np.unique(rng.integers(0, 5000, n)) for n in (rng.integers(0, 200), rng.integers(200, 900)))
        assert (alignment.gallop(short, long) == np.searchsorted(long, short)).all()


def plain_links(text, tokenizer, pieces):
    """Links and groups of one text by their byte positions."""
    if not text:
        return [], ""
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    b, at, spans = pieces.encode(text), 0, []
    for i in b:
        name = pieces.id_to_piece(i)
        size = 1 if pieces.is_byte(i) else len(name.replace("▁", " ").encode())
        spans.append((at, at := at + size))
    if "▁" in text:
        return [], ""
    a_spans, at = [], 0
    for token in a.tokens:  # one character of a token stands for one byte
        a_spans.append((at, at := at + len(token)))
    links = [(a.ids[i], b[j]) for i, (s, e) in enumerate(a_spans) for j, (x, y) in enumerate(spans) if s < y and x < e]
    common, groups, i, j = {e for _, e in a_spans} & {e for _, e in spans}, [], 0, 0
    for end in sorted(common):
        k, m = next(n for n, s in enumerate(a_spans) if s[1] == end) + 1, next(n for n, s in enumerate(spans) if s[1] == end) + 1
        groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, b[j:m])))
        i, j = k, m
    return links, ";".join(groups)


def test_alignment_equals_all_overlaps(spark, odd_texts, model):
    texts = [t for t in odd_texts if len(t or "") < 1000]
    tokenizer, pieces = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        aligned = write_table(alignment.align_texts(rows(spark, texts), file.read(), model), run_folder(spark, "aligned"))
    want = [plain_links(t, tokenizer, pieces) for t in texts]
    documents, best = Counter(p for links, _ in want for p in set(links)), defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: (r.n_links, r.n_best, r.count_sum, r.groups) for r in alignment.link_support(aligned).collect()}
    assert found == {
        i: (len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), groups) for i, (links, groups) in enumerate(want)
    }
    assert alignment.link_support(aligned.limit(0)).count() == 0


def plain_divergence(documents, least, top):
    counts, held, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in documents:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= least]

        def rates(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, others = rates(counts[lang, source]), [s for g, s in counts if g == lang and s != source]
        whole = rates(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        far = sorted((-sum(abs(own[t] - p) for t, p in rates(counts[lang, s]).items()), s.encode()) for s in others)
        more = sorted((whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t])[:top]
        for part, ranked in (("pair", far), ("term", more)):
            found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("block", [2, 256])
def test_divergence_equals_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(divergence, "BUCKET_TERMS", 7)
    rng = random.Random(2)
    words = ["Red", "red", "BLUE", "é", "É", "日本", "x1y", "don't", "a-b", *(f"w{chr(97 + i)}" for i in range(20))]
    texts = [(" ".join(rng.choice(words[: rng.randrange(5, 29)]) for _ in range(rng.randrange(30))), rng.choice(["en", "en", "de"]), f"s{min(rng.randrange(12), 6)}") for _ in range(400)]
    texts += [(None, "en", "s0"), ("", "en", "silent"), ("red", None, None), ("red", "", ""), ("12 34", "fr", "one"), ("red", "fr", "two"), texts[0], texts[0]]
    docs = spark.createDataFrame(texts, "text string, lang string, source string").withColumns({"term": F.lit(1), "n": F.lit(2)}).repartition(3)
    found = list(map(tuple, divergence.divergence(docs, least_documents=9, top=6).collect()))
    assert len(found) == len(set(found)) and set(found) == plain_divergence(texts, 9, 6)
    assert divergence.divergence(docs.limit(0)).count() == 0
