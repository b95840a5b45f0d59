"""Language, quality, secrets, URL verdicts, packing, sharding, fixity and the pipeline."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from mirrorlog.llm import fixity, language, packing, quality, secrets, sharding, url_rules
from mirrorlog.llm.trigrams import trigram_query

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_languages_on_held_out_texts(spark, docs, sf001):
    found = language.identify_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    model = language.fit_languages(docs)
    odd = [(1, None), (2, ""), (3, "123 –😀"), (4, "это совсем другой язык " * 40), (4, "日本")]
    rows = language.predict_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False]
    assert [r.rejected for r in rows] == [True, True, True, True, False]
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs.limit(5), nothing).collect()} == {"und"}


def test_rows_that_share_an_id_are_one_sample(spark, docs):
    once, often = (language.fit_languages(d, sample_texts=10**6) for d in (docs, docs.union(docs).union(docs)))
    assert once.languages == often.languages and once.least == often.least
    assert np.array_equal(once.centroids, often.centroids)


def test_short_texts_in_unknown_languages_are_rejected(spark, docs):
    foreign = [
        "Сегодня утром мы долго ждали поезд на вокзале",
        "Σήμερα το πρωί περιμέναμε πολλή ώρα το τρένο",
        "Dzisiaj rano długo czekaliśmy na pociąg na starym dworcu, a potem postanowiliśmy pójść pieszo",
        "Tänä aamuna odotimme pitkään junaa vanhalla asemalla ja päätimme sitten kävellä kaupunkiin",
    ]
    letters = F.length(F.regexp_replace("text", "[^A-Za-z]", ""))
    known = [r.text for r in docs.where(letters.between(60, 190)).select("text").collect()]
    texts = spark.createDataFrame(list(enumerate(foreign + known)), "doc_id long, text string")
    found = language.predict_languages(texts, language.fit_languages(docs)).orderBy("doc_id").collect()
    assert known and [r.rejected for r in found] == [True] * len(foreign) + [False] * len(known)


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = quality.score_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.9
    empty = quality.text_statistics(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert quality.score_quality(empty, quality.fit_quality(empty, labels.limit(0))).first().score == 0.5


def test_spans_of_secrets(spark):
    # Made-up credentials.
    texts = ["é😀 token = 'abc123' x", "SECRET=token:abcdefgh", "AKIA" + "A" * 16, "f" * 23, "f" * 24, "xoxb-1234567890-abcdef", None, "", "api_key: 0123456789abcdef01234567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).orderBy("doc_id").collect()]
    assert found == [[("assign", 3, 18)], [], [("access", 0, 20)], [], [("hex", 0, 24)], [("chat_token", 0, 22)], [], [], [("assign", 0, 33), ("hex", 9, 33)]]
    clean = [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()]
    assert clean[0] == "é😀 [secret]' x" and clean[8] == "[secret]" and clean[1] == texts[1] and clean[6] is None


def test_secrets_of_rows_that_share_an_id(spark):
    # Made-up credentials.
    texts = ["password = abcdef1", "password = abcdef1", "token: abcdef2", "nothing here", "AKIA" + "B" * 16]
    docs = spark.createDataFrame([(i, t) for i in (7, None) for t in texts], "doc_id long, text string")
    found = [(r.doc_id, r.text, [s.kind for s in r.secrets]) for r in secrets.find_secrets(docs).collect()]
    kinds = [["assign"], ["assign"], ["assign"], [], ["access"]]
    assert sorted(found, key=str) == sorted(((i, t, k) for i in (7, None) for t, k in zip(texts, kinds, strict=True)), key=str)
    clean = [r.text for r in secrets.redact_secrets(docs).collect()]
    assert sorted(clean) == sorted(["[secret]"] * 8 + ["nothing here"] * 2)


def test_trigram_queries_are_necessary():
    assert trigram_query("[0-9a-f]+") is None and trigram_query("(ab|abc)d?") is None
    for pattern, text in ((r"api_?key\s*=", "apikey ="), ("(foo|ba[rz])qux+", "bazquxx"), ("(abc)*defg", "defg"), ("x(abcd)+y", "xabcdabcdy")):
        assert re.search(pattern, text) and any(all(g in text for g in part) for part in trigram_query(pattern))


def test_site_rules_decide_first_and_mined_rules_the_rest(spark):
    urls = ["https://A.Example.com/en/1", "http://www.example.com/en/x", "x://b.net/fr/?q", "ftp://c.org/en/2", "nothing", None, "http://d.com"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://h{i}.example.com/en/{i}") for i in range(50)]
    found = {r.page_id: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("b.net", "/fr/", "net/fr/", "block"),
        ("c.org", "/en/2", None, "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("d.com", "", None, "block"),
    ]


def test_packed_ids_equal_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["Don't,'s stop! 123é–,", "<|endoftext|> x", None, "", "é́ ≠ ≠ \x00\x1c\u0085", "long " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = packing.token_pieces(docs, TOKENIZER).collect()
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(parts, key=lambda p: p.piece) if p.doc_id == i])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_packed_sequences_hold_the_tokens(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["one two", None, "word " * 3000, "one two"]
    packed = packing.pack_documents(spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string"), TOKENIZER).collect()
    sequences = {}
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        own = sequences.setdefault(p.sequence_id, [])
        assert p.offset == len(own) and p.length == len(p.ids) // 4
        own += np.frombuffer(p.ids, "<u4").tolist()
    whole = [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]]
    assert sorted(i for own in sequences.values() for i in own) == sorted(whole) and max(map(len, sequences.values())) <= 2048


def test_sequences_keep_every_limit():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    sequence, offset = packing.fill_sequences(lengths, 100, documents=3, attention=6000 + 4000)
    for s in np.unique(sequence):
        own = np.argsort(offset[sequence == s])
        sizes = lengths[sequence == s][own]
        assert len(sizes) <= 3 and sizes.sum() <= 100 and (sizes**2).sum() <= 10000
        assert (offset[sequence == s][own] == np.cumsum(sizes) - sizes).all()


def test_shards_are_even_and_split_only_hot_texts(spark):
    rows = [(i, "same text " * 20) for i in range(3000)] + [(i, f"{i} " * (i % 70)) for i in range(3000, 9000)] + [(None, None), (1, "")]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() / sizes.mean() < 1.03
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert (found[found.doc_id.isna()].text_crc32 == zlib.crc32(b"")).all()
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_audit_names_the_records_that_differ(spark):
    rows = [(r, f"arc{i % 2}", i, f"record {i}" * 9000) for r in "abc" for i in range(60)]
    rows = [(r, a, i, "damaged" if (r, i) == ("b", 7) else t) for r, a, i, t in rows if (r, i) != ("c", 30)]
    found = fixity.audit_replicas(spark.createDataFrame(rows, "replica string, archive string, record_id long, record string")).collect()
    assert {(f.record_id, len(f.found)) for f in found} == {(7, 3), (30, 2)}


def test_audit_names_records_that_the_first_replica_lacks(spark):
    # Made-up damage: a has lost a record and a whole archive, and holds another record with a wrong text; b has lost one too.
    rows = [(r, f"arc{i % 3}", i, f"record {i}" * 9000) for r in "ab" for i in range(60)]
    rows = [(r, a, i, "damaged" if (r, i) == ("a", 7) else t) for r, a, i, t in rows if (r, i) not in (("a", 30), ("b", 31)) and (r, a) != ("a", "arc2")]
    found = fixity.audit_replicas(spark.createDataFrame(rows, "replica string, archive string, record_id long, record string")).collect()
    lost = {(i, "b") for i in range(60) if i % 3 == 2 or i == 30}
    assert {(f.record_id, "".join(c.replica for c in f.found)) for f in found} == lost | {(7, "ab"), (31, "a")}


def test_audit_of_records_with_several_copies(spark):
    # Both replicas hold record 5 twice with the same two contents; b has a copy of record 6 too many; record 7 is damaged.
    rows = [(r, "arc", i, f"record {i}") for r in "ab" for i in range(9)] + [("a", "arc", 5, "other"), ("b", "arc", 5, "other"), ("b", "arc", 6, "record 6")]
    rows = [(r, a, i, "damaged" if (r, i) == ("b", 7) else t) for r, a, i, t in rows]
    found = fixity.audit_replicas(spark.createDataFrame(rows, "replica string, archive string, record_id long, record string")).collect()
    assert {f.record_id: [c.copies for c in f.found] for f in found} == {6: [1, 2], 7: [1, 1]}


def test_equal_texts_share_a_shard_beside_a_hot_one(spark):
    rows = [(i, "hot " * 30) for i in range(4000)] + [(10_000 + i, f"text {i // 2} " * 5) for i in range(12_000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).toPandas()
    assert found["size"].groupby(found["shard"]).sum().pipe(lambda s: s.max() / s.mean()) < 1.05
    pairs = found[found.doc_id >= 10_000]
    assert (pairs.groupby(pairs.doc_id // 2).shard.nunique() == 1).all()
    assert found[found.doc_id < 10_000].shard.nunique() > 1


def test_rules_from_long_urls_equal_single_tokens(spark):
    """A path of 30 folders in some listed URLs is one token to the miner."""
    deep = "/".join(f"f{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(30))
    rows = [(i, f"http://h{i}.example.com/en/{deep if i < 20 else i}") for i in range(400)] + [(400 + i, f"http://h{i}.com/x") for i in range(400)]
    rows += [(1000, "http://a.org/fab/other"), (1001, "http://a.org/" + deep), (1002, "http://a.org/none"), (1003, None)]
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows) and [found[i] for i in range(1000, 1004)] == ["block", "block", "allow", "allow"]
