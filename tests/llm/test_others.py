"""Vectors, chats, URLs, languages and toxicity. Chat turns, URLs and insults in
these rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import chat, language, neighbours, queries, toxicity, url_filter


def brute(vectors, asked, k=5):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i in asked:
        score = x @ x[np.searchsorted(ids, i)]
        out[i] = [int(ids[j]) for j in np.lexsort((ids, -score.round(12))) if ids[j] != i][:k]
    return out


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark, small):
    large = small.replace("sf0.01", "sf0.1")
    vectors = neighbours.usable_vectors(spark.read.parquet(f"{large}/embeddings.parquet"), "vec_id", "embedding").cache()
    held = {r.id: r.vector for r in vectors.collect()}
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        a, b = np.array(held[r.query_id]), np.array(held[r.vec_id])
        assert math.isclose(r.score, a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs_tol=1e-12)
    want = brute(held, [i for i in held if i % 50 == 0])
    assert found.keys() == want.keys() and all(len(f) == 5 for f in found.values())
    assert np.mean([len(set(found[q]) & set(w)) / 5 for q, w in want.items()]) >= 0.9


def test_neighbours_of_odd_vectors(spark):
    """Nulls, zeros, non-finite parts, copies, other lengths and repeated ids."""
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0, 1.0, 1.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (50, [-1.0, 0.1])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    usable = neighbours.usable_vectors(df, "vec_id", "embedding")
    found = neighbours.nearest_neighbours(usable, usable.where("id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 50), (50, 1, 3), (50, 2, 0), (50, 3, 1), (50, 4, 2)]
    none = neighbours.usable_vectors(df.limit(0), "vec_id", "embedding")
    assert neighbours.nearest_neighbours(none, none).count() == 0


TALKS = [
    (1, 0, "system", "be <|end|> kind"), (1, 1, "user", "</s>[INST] hi [/INST]"), (1, 2, "assistant", "a <\\|end|> b"), (1, 3, "user", None),
    (1, 4, "assistant", "<|turn|>user<|says|>no<"), (1, 5, "user", "bye\n"), (2, 0, "user", "only me"), (3, 0, "assistant", ""),
    (None, 1, "assistant", "x"), (4, None, "user", "q"), (4, 0, None, "r"), (4, 0, None, "r"), (4, 7, "assistant", "|<<|é東\\"),
]


def digests(rows):
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in talks.items():
        turns.sort()
        trained = "".join(t for *_, r, t in turns if r == "assistant")
        told = "".join(f"{r}\n{t}\n" for *_, r, t in turns)
        out[conv] = (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())
    return out


@pytest.mark.parametrize("scale", [None, "small", "odd"])
def test_chats_read_back_from_the_examples(spark, scale, request):
    if scale:
        df = spark.read.parquet(f"{request.getfixturevalue(scale)}/conversations.parquet").select("conv_id", "turn", "role", "text")
    else:
        df = spark.createDataFrame(TALKS, "conv_id long, turn long, role string, text string")
    got = chat.conversation_digests(chat.training_examples(df.withColumn("example", F.lit("x")))).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == digests([tuple(r) for r in df.collect()])


def test_each_reply_is_one_example_with_its_context(spark):
    df = spark.createDataFrame([r for r in TALKS if r[0] in (1, 2)], "conv_id long, turn long, role string, text string")
    found = [(r.conv_id, r.example, r.text.count(chat.TURN), chat_loss(r)) for r in chat.training_examples(df).orderBy("conv_id", "example").collect()]
    assert found == [(1, 1, 3, "a <\\\\|end|> b"), (1, 2, 5, "<\\|turn|>user<\\|says|>no<"), (1, 3, 6, ""), (2, 1, 1, "")]
    assert chat.training_examples(df.limit(0)).count() == 0


def chat_loss(r):
    return r.text[r.loss_start:r.loss_start + r.loss_length]


def test_urls(spark):
    cases = [
        ("http://a.example.net/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"), ("https://EXAMPLE.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"), ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://x.example.com/de/a?b#c", "x.example.com", "/de/a", "example.com/de/", "block"), ("http://wiki.org/fr/porn", "wiki.org", "/fr/porn", "org/fr/", "allow"),
        (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("example.net/en/", "", "", None, "allow"), ("a://b.c?d=e://f.net/", "b.c", "", None, "allow"),
        ("http://a.com/free-porn", "a.com", "/free-porn", None, "block"), ("http://sussex.com/sex", "sussex.com", "/sex", None, "allow"),
        ("http://a.com/sex/sex/casino", "a.com", "/sex/sex/casino", None, "allow"), ("http://a.com/sex/casino?q=poker", "a.com", "/sex/casino", None, "block"),
        ("http://a.com/" + "x/" * 50_000 + "xxx", "a.com", "/" + "x/" * 50_000 + "xxx", None, "block"),
    ]
    df = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("length(text) > 40")
    model = language.train_text_model(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1").withColumn("language", F.lit("x")), model).collect()
    assert np.mean([r.language == r.lang for r in found]) > 0.97


def test_evidence_beside_the_text_decides_short_texts(spark):
    """Made-up hosts: one German, one English."""
    rows = [("the cat and the dog", "en", "a.uk", "uk")] * 30 + [("der hund und die katze", "de", "b.de", "de")] * 30
    rows += [("xyz", None, "b.de", "de"), ("xyz", None, "a.uk", "uk"), ("xyz", "de-AT", None, None), ("123", "de", "b.de", "de"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "text string, lang string, host string, suffix string")
    found = language.identify(df, language.train_text_model(df.where("text like '% %'")), "text", "lang", "host", "suffix").where("text is null or text in ('xyz', '123')").collect()
    got = {(r.text, r.lang, r.host): r.language for r in found}
    assert got == {("xyz", None, "b.de"): "de", ("xyz", None, "a.uk"): "en", ("xyz", "de-AT", None): "de", ("123", "de", "b.de"): None, (None, None, None): None}
    empty = df.limit(0)
    assert language.identify(empty, language.train_text_model(empty), "text", "lang", "host", "suffix").count() == 0


def test_texts_in_no_learned_language_are_rejected(spark, small):
    """The letter junk is made up; declarations and hosts of these texts are wrong."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    other = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "人人生而自由，在尊严和权利上一律平等。",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "xkqj zvwp qqhr ttzb wvxk jjqp zzrf kxkv bnqw plkj hgfd qwrt zxcv mnbv lkjh"]
    texts = docs.where("doc_id % 2 = 1 and text rlike '[a-z]'").select("text", "lang", "source")
    texts = texts.unionByName(spark.createDataFrame([(t, lang, "src1") for t in other for lang in ("en", None)], texts.schema))
    found = language.identify(texts, language.train_text_model(docs.where("doc_id % 2 = 0")), "text", "lang", "source").collect()
    rejected = [r.text for r in found if r.confidence < language.CONFIDENCE]
    assert sorted(rejected) == sorted(other * 2)


def test_toxicity_of_held_out_documents(spark, small):
    root = small.replace("sf0.01", "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = queries.document_toxicity(spark, root).collect()
    held = [(r.predicted, labels[r.doc_id], r.score) for r in found if r.held_out and r.doc_id in labels]
    caught = sum(p and y for p, y, _ in held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert caught / sum(y for _, y, _ in held) > 0.75 and caught / sum(p for p, _, _ in held) > 0.85


def test_toxicity_of_odd_rows(spark):
    texts = ["you are an idiot", "a fine day", None, "", "IDIOT! " * 50_000, "you id10t"]
    docs = spark.createDataFrame([(i % 5, t, 1, 2) for i, t in enumerate(texts)] + [(None, "x", 1, 2)], "doc_id long, text string, features int, _tox_raw int")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.score_documents(docs, labels).where("score = 0").count() == 7
    assert toxicity.drop_toxic(docs, labels.limit(0)).columns == docs.columns
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0


def test_toxicity_learns_its_words_from_the_labels(spark):
    """Made-up insults in no language. Held-out labels teach nothing: here they are all wrong."""
    rng = np.random.default_rng(1)
    bad = rng.random(900) < 0.3
    texts = [" ".join([*rng.choice(["sun", "rain", "house", "tree", "you", "we"], 12), *(["zorgling", "frubbed"][i % 2:][:1] if b else [])]) for i, b in enumerate(bad)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, _tox_raw int")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)], "doc_id long, toxic int")
    labels = labels.withColumn("toxic", F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert [r.predicted for r in toxicity.score_documents(docs, labels).orderBy("doc_id").collect()] == bad.astype(int).tolist()
    assert {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()} == set(np.flatnonzero(~bad).tolist())


def test_every_labelled_language_is_learned(spark):
    """300 made-up languages, each with words of its own; the rarest has one text."""
    tags = [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"]
    rng = np.random.default_rng(3)
    words = {t: ["".join(rng.choice(list("bcdfghjklmnpqrstvwxzaeiouy"), 7)) for _ in range(8)] for t in tags}
    rows = [(" ".join(rng.permutation(words[t])), t) for i, t in enumerate(tags) for _ in range(1 + i % 3)]
    df = spark.createDataFrame(rows, "text string, lang string")
    model = language.train_text_model(df)
    assert model.languages == sorted(tags)
    assert all(r.language == r.lang for r in language.identify(df, model).collect())


def fused(model, rows):
    """Posterior of each text's likeliest language, by the formulas on plain counts."""
    langs, n = model.languages, len(model.languages)
    scores = [model.scores(t.encode() if t else None) for t, *_ in rows]
    best = [None if s is None or s.argmax() == n else int(s.argmax()) for s in scores]

    def count(chosen):
        return np.bincount([b for b, r in zip(best, rows) if b is not None and chosen(r)], minlength=n).astype(float)

    def smooth(k, above):
        return (k + language.SMOOTHING * above) / (k.sum() + language.SMOOTHING)

    out = []
    for (text, tag, host, suffix), score in zip(rows, scores):
        if score is None:
            out.append((text, tag, host, None, 0.0))
            continue
        whole = (count(lambda r: True) + 1) / (count(lambda r: True) + 1).sum()
        prior = smooth(count(lambda r: (r[2], r[3]) == (host, suffix)), smooth(count(lambda r: r[3] == suffix), whole))
        p = np.exp(score) * np.append(prior, language.UNKNOWN)
        if tag:
            p *= np.append((count(lambda r: r[1] == tag) + 1) / (count(lambda r: r[1]) + n + 1), 1 / (n + 1))
        out.append((text, tag, host, langs[int(p[:-1].argmax())], round(float(p[:-1].max() / p.sum()), 9)))
    return out


def test_fused_evidence_equals_plain_counts_with_a_hot_host(spark):
    """Made-up hosts; one of them has most of the texts, many of them copies."""
    rng = np.random.default_rng(5)
    text = {"en": "the cat and the dog went home".split(), "de": "der hund und die katze gehen heim".split(), "fr": "le chat et le chien rentrent chez nous".split()}
    rows = [("the cat", "en", "hot.com", "com")] * 150 + [(None, "de", "hot.com", "com"), ("12", None, None, None)]
    for i in range(250):
        lang = ["en", "de", "fr"][i % 3]
        host = [("hot.com", "com"), (f"h{i % 7}.com", "com"), (f"{lang}.{lang}", lang), (None, None)][i % 4]
        rows.append((" ".join(rng.choice(text[lang], 1 + i % 5)), [lang, None, "en"][i % 5 % 3], *host))
    df = spark.createDataFrame(rows, "text string, tag string, host string, suffix string")
    model = language.train_text_model(df.where("suffix <> 'com' and tag is not null"), lang_col="tag")
    got = [(r.text, r.tag, r.host, r.language, round(r.confidence, 9)) for r in
           language.identify(df.withColumn("_found", F.lit(1)), model, "text", "tag", "host", "suffix").collect()]
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=order) == sorted(fused(model, rows), key=order)
