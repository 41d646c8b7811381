"""The document operators against brute-force versions, over real tables and
hand-made rows. Texts in these rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import byte_bpe, decontamination, licenses, queries, simhash, token_counts
from larder.llm.common import tokenizer_file

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {b: b + 32 for b in range(65, 91)}
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
ODD = [
    (1, None, None), (2, "", "en"), (3, "  \n\t ", "en"), (4, "One", None), (5, "one two", "en"), (5, "one two", "en"),
    (None, "a text without an id", "en"), (6, LONG, "en"), (7, LONG, "en"), (8, "ÄÖ ß 'quoted' naïve café 東京 \x00\x1f!", "de"),
    (9, "Released under the MIT License. mit license mit license", "fr"), (10, "<|endoftext|> you're 12345   \n\n x", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows; the extra columns have names that the operators use too."""
    return spark.createDataFrame([(i, t, lang, "src", "x", 1.5) for i, t, lang in ODD],
                                 "doc_id long, text string, lang string, source string, score string, tokens double")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def leaks(docs, items):
    phrases = {}
    for item, text in items:
        w = words(text)
        if item is not None:
            phrases.setdefault(str(item), set()).update(tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9)) if w)
    holders = defaultdict(set)
    for item, ps in phrases.items():
        for p in ps:
            holders[p].add(item)
    sizes, out = {len(p) for p in holders}, []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (h := holders.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= h
        out.append((doc, len(w), len(hit), ",".join(sorted(found))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_leaks_match_a_scan_of_every_phrase(spark, scale, request):
    root = request.getfixturevalue(scale)
    want = leaks(table(spark, root, "documents").select("doc_id", "text").collect(), table(spark, root, "benchmark").select("item_id", "text").collect())
    got = rows(queries.benchmark_leaks(spark, root), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted(((d, n, h, len(i.split(",")) if i else 0, hashlib.sha256(i.encode()).hexdigest(), h > 0) for d, n, h, i in want), key=repr)
    assert any(h for _, _, h, _ in want)


def test_leaks_in_odd_rows_and_short_items(spark, docs, monkeypatch):
    """Small segments and blocks give the same result as large ones."""
    items = [(1, "one"), (2, "TWO!"), (3, None), (None, "text without an id"), (4, ""), (1, "mit license mit"),
             (5, " ".join(f"word{i}" for i in range(970, 977)) + " word0 word1 word2 word3 word4")]
    want = leaks([(r.doc_id, r.text) for r in docs.collect()], items)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for segment, block in ((10**6, 10**6), (5, 3)):
        monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment)
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        found = decontamination.contamination(docs, bench)
        assert sorted(((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in found.collect()), key=repr) == want


def test_phrase_with_a_moved_word_is_a_proximity_match(spark):
    docs = spark.createDataFrame([(1, "the quick brown old fox jumps"), (2, "quick the brown fox jumps"), (3, "jumps fox brown quick the")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "the quick brown fox jumps")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, bench).collect()}
    assert [found[i].near_items for i in (1, 2, 3)] == [["7"], ["7"], []]
    assert all(r.n_hit == 0 for r in found.values())


def test_index_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 1)
    texts = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    files = decontamination.build_index(texts, "doc_id", "text").groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) == 50
    assert max(f["count"] for f in files) <= 4


def fingerprint(text):
    w = [x for x in re.split("[\x20\x09-\x0d]+", (text or "").translate(LOWER)) if x]
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(docs, distance=2):
    prints = [(d, fingerprint(t)) for d, t in docs]
    root = {f: f for _, f in prints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    fs = sorted(root)
    for i, a in enumerate(fs):
        for b in fs[i + 1:]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    least = defaultdict(list)
    for d, f in prints:
        least[find(f)].append(d)
    first = {f: min((d for d in ds if d is not None), default=None) for f, ds in least.items()}
    return sorted(((d, f"{f:016x}", first[find(f)]) for d, f in prints), key=repr)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_near_duplicates_match_all_pairs(spark, scale, request):
    root = request.getfixturevalue(scale)
    want = groups(table(spark, root, "documents").select("doc_id", "text").collect())
    assert rows(queries.near_duplicate_documents(spark, root), "doc_id", "fingerprint", "component_id") == want
    assert len({w[2] for w in want}) < len(want)


def test_near_duplicates_of_odd_rows(spark, docs):
    found = simhash.near_duplicates(docs)
    assert rows(found, "doc_id", "fingerprint", "component_id") == groups([(r.doc_id, r.text) for r in docs.collect()])
    kept = found.where("kept").select("component_id").distinct().count()
    assert kept == found.select("component_id").distinct().count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_leaked_documents_without_an_id_go(spark, tmp_path):
    passage = "which of these ten made up words stands in the benchmark item"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {passage} then"), (None, "clean"), (None, None), (1, passage), (2, "clean"), (1, "clean too")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.not_leaked(spark, docs, str(tmp_path))
    assert rows(kept, "doc_id", "text") == sorted([(None, "clean"), (None, None), (2, "clean"), (1, "clean too")], key=repr)


def test_chain_of_links_is_one_component(spark):
    """A made-up chain in random order; each link joins two neighbours only."""
    order = sorted(range(300), key=lambda i: i * 7919 % 301)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in simhash.components(links).collect()} == {(i, 0) for i in range(300)}


def test_license_phrases_match_a_word_scan(spark, small, docs):
    def scan(text):
        w, found = words(text), []
        for phrase, label in licenses.PHRASES.items():
            p = phrase.split()
            found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
        at = [i for i, _ in found]
        return len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))

    for df in (table(spark, small, "documents"), docs):
        got = licenses.license_scan(df)
        want = sorted(((r.doc_id, *scan(r.text)) for r in df.collect()), key=repr)
        assert rows(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want
        for r in got.collect():
            assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1
    assert licenses.license_scan(docs.limit(0)).count() == 0


def test_license_filters_lose_no_match(spark, small):
    """Every block that holds enough words of a template is found."""
    got = {r.doc_id: {(m.word, m.label, round(m.containment, 9)) for m in r.matches}
           for r in licenses.license_scan(table(spark, small, "documents"), containment=0.5).collect()}
    sets = [(label, set(words(t))) for label, t in licenses.TEMPLATES]
    half, seen = licenses.BLOCK_WORDS // 2, 0
    for r in table(spark, small, "documents").collect():
        w = words(r.text)
        want = {(i, label, round(len(t & b) / len(t), 9)) for i in range(0, max(len(w), 1), half)
                for b in [set(w[i:i + 2 * half])] for label, t in sets if len(t & b) >= 0.5 * len(t)}
        seen += len(want)
        assert got[r.doc_id] == want
    assert seen


def license_labels(spark, texts):
    found = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.labels for r in sorted(found, key=lambda r: r.doc_id)]


def test_reserved_rights_need_no_second_sentence(spark):
    texts = ["A short story.\nAll rights reserved.", "No part of this publication may be reproduced without prior written permission.",
             "All seats are reserved for those who know their rights."]
    assert license_labels(spark, texts) == ["all-rights-reserved", "all-rights-reserved", ""]


def test_similar_notices_keep_their_own_labels(spark):
    creative = "This work is licensed under a Creative Commons {} International License"
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
           "License as published by the Free Software Foundation, either version {} of the License")
    terms = "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
    want = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by", "Licensed under CC BY-NC 3.0": "cc-by",
        creative.format("Attribution 4.0"): "cc-by-4.0", creative.format("Attribution-ShareAlike 4.0"): "cc-by-sa-4.0",
        creative.format("Attribution-NonCommercial-ShareAlike 4.0"): "",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        gpl.format("", 3): "gpl,gpl-3.0", gpl.format("", 2): "gpl", gpl.format("Lesser ", 3): "",
        "Released under the MIT License": "mit", "Released under the BSD License": "",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the Mozilla Public License, Version 2.0": "", terms: "apache-2.0",
        f'Licensed under the Educational Community License, Version 2.0 (the "License"); {terms}': "",
    }
    assert dict(zip(want, license_labels(spark, list(want)))) == want


def test_token_counts_equal_the_library(spark, small, docs):
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    for df in (table(spark, small, "documents"), docs):
        want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in df.collect()]
        assert rows(token_counts.token_counts(df), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(((*w, w[2] > 2048) for w in want), key=repr)


@pytest.fixture(scope="module")
def encoding():
    ranks = {t: i for t, i in _ranks()}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ranks():
    import base64

    for line in tokenizer_file("byte_bpe_50k.tiktoken").splitlines():
        token, rank = line.split()
        yield base64.b64decode(token), int(rank)


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, small, docs, encoding):
    for df in (table(spark, small, "documents"), docs):
        tokens = byte_bpe.encode(df)
        want = sorted(((r.doc_id, encoding.encode_ordinary(r.text or "")) for r in df.collect()), key=repr)
        assert rows(tokens, "doc_id", "tokens") == want
        texts = sorted(((r.doc_id, (r.text or "").encode()) for r in df.collect()), key=repr)
        assert sorted(((r.doc_id, bytes(r.decoded)) for r in byte_bpe.decode(tokens).collect()), key=repr) == texts


def test_words_beyond_the_memory_are_encoded_too(monkeypatch, encoding):
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 3)
    monkeypatch.setattr(byte_bpe, "QUERY_WORDS", 2)
    codec = byte_bpe.Codec(tokenizer_file("byte_bpe_50k.tiktoken"))
    for texts in (["several different words", "", "more words  here\n"], ["several other words", "x" * 300]):
        tokens = codec.encode(texts)
        assert [t.tolist() for t in tokens] == [encoding.encode_ordinary(t) for t in texts]
        assert codec.decode(tokens) == [t.encode() for t in texts]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert byte_bpe.encode(none, decoded=True).count() == token_counts.token_counts(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(none, bench).count() == 0
    assert decontamination.contamination(docs, bench).where("n_hit > 0").count() == 0


def test_phrases_fill_a_long_text():
    """Their places take one pass, however many there are."""
    found = licenses.phrase_places([w.encode() for w in words("x " + "MIT license, " * 200_000)], licenses.PHRASES)
    assert found == [(1 + 2 * i, "mit") for i in range(200_000)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, tiny, docs, name, stage):
    """Nulls, repeats, very long texts, and columns with names that operators use."""
    clashing = docs.withColumnsRenamed({"score": "_found", "tokens": "_tox_raw"})
    held = {tuple(r) for r in clashing.collect()}
    for df in (clashing, clashing.limit(0)):
        left = stage(spark, df, tiny)
        if name == "tokens":
            assert left.count() == df.count()
        else:
            assert left.columns == df.columns
            assert {tuple(r) for r in left.collect()} <= held


def test_stages_keep_clean_documents_once(spark, tmp_path):
    """Made up: a clean text, its copy, a leaked passage, an insult that the labels know, and letter junk."""
    leak = "one quick brown fox jumps over two lazy dogs near the river bank"
    days = ["monday", "tuesday", "friday", "sunday", "today", "tomorrow", "yesterday"]
    plain = [f"the {a} train to the {b} village {c} {n}" for n, (a, b, c) in enumerate(
        (a, b, c) for a in days for b in ("green", "old", "small", "far", "next", "last") for c in ("leaves at noon", "was late again", "needs more room", "is quite full"))]
    rude = [f"{t} you zorgling zorgling" for t in plain[::3]]
    texts = [*plain, *rude, plain[5], f"she wrote that {leak} and then she left the room", "xkqj zvwp qqhr ttzb wvxk jjqp zzrf kxkv bnqw plkj hgfd qwrt zxcv mnbv"]
    lang = ["en"] * (len(texts) - 1) + [None]
    spark.createDataFrame(list(zip(range(len(texts)), texts, lang, ["s"] * len(texts))), "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i >= len(plain))) for i in range(len(plain) + len(rude))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(plain)))
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)
