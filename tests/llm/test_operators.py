"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm import (bpe, jobs, language, mixing, quality, secrets, simhash, token_counts, topk, toxicity,
                           warc)
from patronage.operators import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id bigint, text string, source string, lang string, size string"


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, copies, a hot source, null and blank texts, a repeated row, and a column that clashes with a result."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 40, 200]))), "hot" if i % 3 else f"s{i % 4}", "en", "x") for i in range(200)]
    rows += [(300 + i, rows[5][1] if i % 2 else rows[2][1] + " tail", "hot", "en", "x") for i in range(20)]
    rows += [(400, None, None, None, None), (401, "", "s1", "en", ""), (402, " \t\n", None, "en", ""), (7, *rows[7][1:])]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def brute_fingerprint(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents):
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in documents.collect()]
    group = {r: r[0] for r in rows}
    for _ in range(5):
        for a in rows:
            for b in rows:
                if (a[1] ^ b[1]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(documents).collect()
    assert sorted((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in got) == sorted((*r, group[r]) for r in rows)
    kept = [r.doc_id for r in simhash.keep_one_per_group(documents).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def test_only_near_copies_replace_each_other(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, b), (2, b), (3, c), (3, c), (3, d), (4, d), (None, a), (None, a + "\n"), (None, "x y z"), (None, "x y z"), (None, "u v w")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (3, c), (3, d), (None, "x y z"), (None, "u v w")], key=str)


def test_trees_lose_no_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 300, np.uint64)
    near = np.repeat(centres, 10) ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64))
    values = np.unique(np.concatenate([centres, near])).view(np.int64)
    together = defaultdict(set)
    for shift in (0, 32):
        tree = simhash.VantageTree(simhash._half(values[::5], shift), 1, 16, 0)
        for shard, members in tree.shards(simhash._half(values, shift)):
            for m in members:
                together[m].add((shift, shard))
    for i, value in enumerate(values.view(np.uint64)):
        for j in np.flatnonzero(np.bitwise_count(values.view(np.uint64) ^ value) <= 3):
            assert together[i] & together[j]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
    assert components.connected_components(spark.createDataFrame([], "u bigint, v bigint")).isEmpty()


def test_mix_meets_its_targets(documents):
    report = mixing.mixing_report(documents, (3, 1, 2), 1.5)
    assert report.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = report.join(documents.select("doc_id", "source").distinct(), "doc_id").collect()
    assert sorted(r.doc_id for r in report.collect()) == sorted(r.doc_id for r in documents.collect())
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    order = sorted((s for s in by_source if s), key=str) + [None]
    size = {s: by_source[s][0].source_size for s in order}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(size.values()), set(order)
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * size[s]}:
        target |= {s: 2 * size[s] for s in over}
        free -= over
        left -= sum(2 * size[s] for s in over)
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for s, docs in by_source.items():
        assert docs[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in docs) - target[s]) <= max(r["size"] for r in docs)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in docs)
    mixed = mixing.mixed(documents, (3, 1, 2), 1.5)
    assert mixed.columns == documents.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(r.taken for r in report.collect())


@pytest.mark.parametrize("broadcast", [1000, 0])
def test_archive_round_trip(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(warc, "_BROADCAST_PAYLOADS", broadcast)
    shared = "<p>é</p>" * 300
    pages = [(1, "http://www.example.com/a", shared), (5, "http://example.com:80/b?q=1", shared), (3, "http://b.example.org/", shared),
             (4, None, "short"), (6, "http://www.example.com/a", "short"), (7, "odd url\n", None), (8, "http://www.example.com/a", "<x>" * 999)]
    pages += [(i, "http://hot.example.com/", f"page {i}") for i in range(100, 140)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.archive_and_read(spark, df, str(tmp_path), payload=True).collect()}
    assert sorted(got) == sorted(p[0] for p in pages)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_a_url_that_fills_several_index_files_hides_no_other(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_BLOCK_LINES", 5)
    urls = [None if i % 3 else f"http://{'az'[i % 2]}.example.com/{i}" for i in range(300)] + [f"http://hot{i % 7}.example.com/" for i in range(707)]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id bigint, url string, html string")
    got = warc.archive_and_read(spark, pages, str(tmp_path)).select("page_id").collect()
    assert sorted(r.page_id for r in got) == list(range(1007))


def test_pages_without_an_id_are_archived_as_responses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_BLOCK_LINES", 5)
    pages = [(None, "http://a.example.com/", "x" * 2000)] * 100 + [(9, "http://a.example.com/", "x" * 2000), (3, None, "x" * 2000), (4, "http://b.example.com/", "y")]
    got = warc.archive_and_read(spark, spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path)).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in got) == sorted(
        [("None", "response", None)] * 100 + [("9", "response", None), ("3", "revisit", 9), ("4", "response", None)])


def test_letters_marks_and_case_encode_as_the_library_does(vocabulary):
    library, coder = Tokenizer.from_str(vocabulary), bpe.Transducer(vocabulary)
    words = [a + b + c for a in ("", "X", "ª", "İ", "É", "ß", "1", "'", "<|endoftext|>") for b in ("", "a", "ÀB", "don't", "dogs")
             for c in ("", ".", "!?", "'", "'s", "²", "\u0301", "7", "ñ,")]
    for word in [*words, *words]:  # the second time, ids come from memory
        assert np.frombuffer(coder.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_encoding_equals_the_library(spark, documents, vocabulary):
    library, coder = Tokenizer.from_str(vocabulary), bpe.Transducer(vocabulary)
    rng = random.Random(5)
    texts = ["", " ", "It's 12 o'clock!", "a<|endoftext|>b", "ΟΔΟΣ ẞ İ", "日本語 テスト", "a\x1cb c\x85d", "x" * 5000, "😀é" * 800, "՘-₏"]
    texts += ["".join(rng.choices("etaoinshr", k=3000)) for _ in range(5)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = coder.encode(text)
        assert array("I", packed).tolist() == ids
        assert coder.decode(packed) == library.decode(ids, skip_special_tokens=False)
    rows = bpe.unpack_ids(bpe.decode(bpe.encode(documents, vocabulary), vocabulary)).collect()
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == library.decode(r.token_ids, skip_special_tokens=False)


def test_secrets_match_plain_search(spark):
    # Every credential here is made up for the test.
    parts = ["password = 'hunter22'", "TOKEN:abc", "token='token'=abcdefgh", "api_key=ABCdef123", "AKIA" + "Q7" * 9, "AKIAXX", "ab12" * 8,
             "-----BEGIN RSA PRIVATE KEY-----", "ordinary words", "é" * 9, "https://me:pw123@example.com/"]
    rng = random.Random(2)
    texts = [" ".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(600)] + [None, "", "x " * 50_000 + "secret: abcdef"]
    rows = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in rows:
        want = []
        for order, rule in enumerate(secrets.RULES):
            pattern = r"[0-9a-f]+" if rule.kind == "hex" else rule.pattern
            want += [(m.start(), order, m.end(), rule.kind) for m in re.finditer(pattern, r.text or "", rule.flags)
                     if len(m[rule.group]) >= (24 if rule.kind == "hex" else rule.length)]
        assert [(s.start, s.end, s.kind) for s in r.secrets] == [(a, b, k) for a, _, b, k in sorted(want)]
    masked = secrets.mask_secrets(spark.createDataFrame([("a password=hunter22 b",), (None,)], "text string")).collect()
    assert [r.text for r in masked] == ["a [secret] b", None]


def test_whole_keys_and_logins_are_masked(spark):
    # Every key and login here is made up for the test.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["Ab3+/xYz" * 8, "Qr7Lm0Pk" * 8, "Zz9="]
    whole = "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *lines])
    cases = {f"a {whole}\n{end} b": "a [secret] b", f"a {whole}\nb c": "a [secret]\nb c", f"a {whole}": "a [secret]",
             '{"k": "' + "\\n".join([begin, *lines, end]) + '\\n"}': '{"k": "[secret]\\n"}',
             " ".join([begin, *lines[:2], "and more"]): "[secret] and more", f"{begin} opens a key. {whole}\n{end}": "[secret] opens a key. [secret]",
             "redis://:pw123@host": "redis[secret]host", f"https://me:{'q' * 300}@host/": "https[secret]host/",
             f"https://{'q' * 300}:x@host/": "https[secret]host/", "http://host:80/a@b": "http://host:80/a@b"}
    rows = secrets.mask_secrets(spark.createDataFrame([(t, t) for t in cases], "text string, was string")).collect()
    assert {r.was: r.text for r in rows} == cases


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(0, 0.3, 12).round(1).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)]
    odd = [(2000, None), (2050, [float("nan")] * 12), (2100, [None] * 12), (2150, [float("inf")] * 12)]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in topk.top_matches(df, df.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in best]
    assert not got


def test_quality_counts_and_host_verdicts(spark, documents):
    texts = ["a b c d e f a b c d e g", "x\nx\n \n\nx y", "# $ *", "one " * 40]
    extra = spark.createDataFrame([(900 + i, t, "bad", "en", "x") for i, t in enumerate(texts * 10)], DOCUMENT)
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents.union(extra)).collect()}
    for d in documents.union(extra).collect():
        words, places, covered = WORD.findall(d.text or ""), defaultdict(list), set()
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        for at in places.values():
            covered |= {i + k for i in at if len(at) > 1 for k in range(5)}
        lines = [x for x in (d.text or "").split("\n") if WORD.search(x)]
        r = rows[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", d.text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert not rows[900].host_kept and rows[5].host_kept and rows[5].kept


def test_word_pieces_equal_greedy_matching(documents):
    pieces = token_counts.vocabulary_pieces(bpe.load_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    known, longest = set(pieces), max(map(len, pieces))

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in known):]
            n += 1
        return n

    for r in token_counts.count_pieces(documents, pieces).collect():
        words = (r.text or "").encode().split()
        assert (r.counts.words, r.counts.pieces) == (len(words), sum(greedy(b" " + w) for w in words))


def test_language_and_toxicity_on_held_out_documents(spark, mid_dir):
    held = jobs.document_languages(spark, mid_dir).where("held_out").join(jobs.table(spark, mid_dir, "documents"), "doc_id")
    assert held.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    scored = jobs.toxicity_scores(spark, mid_dir).where("held_out").join(jobs.table(spark, mid_dir, "labels"), "doc_id")
    rates = dict(scored.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert rates[0] < 0.05 and rates[1] > 0.6


def test_models_handle_odd_rows(spark, documents):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "palabra " * 20_000)], "doc_id bigint, text string")
    model = language.fit(documents)
    assert [r.language.lang for r in language.identify_language(odd, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]
    none = language.fit(documents.limit(0))
    assert {r.language.lang for r in language.identify_language(odd, none).collect()} == {"und"}
    labelled = documents.withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    for rows in (labelled, labelled.limit(0)):
        scores = [r.score for r in toxicity.score_toxicity(odd, toxicity.fit(rows)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_empty_and_short_vectors_count_as_zeros(spark):
    def matches(rows: list) -> list[tuple]:
        df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        return sorted(map(tuple, topk.top_matches(df, df.where("vec_id = 0"), 2).collect()))

    assert matches([(0, []), (2, []), (1, []), (3, [])]) == [(0, 1, 1, 0), (0, 2, 2, 0)]
    assert matches([(0, [1.0, 1.0]), (1, [1.0]), (2, []), (3, [-1.0, -1.0])]) == [(0, 1, 1, 65536), (0, 2, 2, 0)]
    assert matches([(0, [1.0])]) == []


def test_mix_keeps_columns_of_any_name(spark, documents):
    names = ["target", "edge", "copies", "with_edge", "source_size", "_size", "_place", "_source", "_row", "_plan", "_times", "_key"]
    clashing = documents.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    got, plain = mixing.mixed(clashing, (3, 1, 2), 1.5), mixing.mixed(documents, (3, 1, 2), 1.5)
    assert got.columns == clashing.columns
    assert got.select(*documents.columns).exceptAll(plain).isEmpty() and got.count() == plain.count()
    assert got.where(F.col("edge") != F.concat(F.lit("edge"), F.col("doc_id").cast("string"))).isEmpty()


def test_documents_keep_their_language_if_none_can_be_learnt(spark):
    rows = [(5, "some words", None), (6, "палец", "ru"), (7, "12 !?", None), (8, None, None), (9, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    unlabelled = docs.withColumn("lang", F.when(jobs.fold("doc_id", 5) == 0, F.col("lang")))
    kept = corpus_pipeline.identify_languages(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == [5, 6]


def test_empty_tables(spark, documents, vocabulary, tmp_path):
    none = documents.limit(0)
    pages, vectors = spark.createDataFrame([], "page_id bigint, url string, html string"), spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (simhash.near_duplicates(none), simhash.keep_one_per_group(none), mixing.mixing_report(none, (3, 1, 2), 1.5),
                   mixing.mixed(none, (3, 1, 2), 1.5), quality.quality_verdicts(none), secrets.find_secrets(none),
                   jobs.encoded_documents(none, vocabulary), warc.archive_and_read(spark, pages, str(tmp_path)), topk.top_matches(vectors, vectors, 5)):
        assert result.count() == 0
