"""Toxicity scores: gradient-boosted trees over dense features of a text, with
isotonic calibration, so that a score is a probability.

The lexicon is learned from the labelled texts: word beginnings that toxic texts
have far more often than others. No word is fixed, so it fits the languages and
forums that the labels come from. The trees see each text through a lexicon that
was learned without it, as they will see new texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import words
from larder.session import shared_dir

#: Labelled rows that the model is fitted on at most.
TRAIN_ROWS = 20_000
#: Least score of a text called toxic.
THRESHOLD = 0.3

# Forms of address in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi vous votre du dich dir dein euch ihr usted ustedes tú vosotros".split()

#: Lengths in characters of the word beginnings that can be learned; whole words
#: count as well.
BEGINNINGS = (4, 5, 6, 7)
#: Log-likelihood ratio from which one is learned (12: odds of chance of about 1
#: in 160,000), and the share of toxic texts among those that have it.
LEARN_FROM, LEARN_SHARE = 12.0, 0.9

#: Parts of the labelled rows, each seen through a lexicon of the others.
FOLDS = 4

#: Words between one of the lexicon and a form of address that count as close.
NEAR = 5

_ADDRESS = frozenset(w.encode() for w in SECOND_PERSON)
# Signs and digits that stand for letters inside a word.
_DISGUISED = re.compile(rb"[A-Za-z]*[A-Za-z][@$*!013457]+[A-Za-z][A-Za-z@$!013457]*")
_PLAIN = bytes.maketrans(b"@$!013457", b"asioieast")
_UPPER, _PUNCTUATION = bytes(range(65, 91)), b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def beginnings(word: bytes) -> set[bytes]:
    """The word and its beginnings, in UTF-8."""
    if word.isascii():
        return {word, *(word[:n] for n in BEGINNINGS)}
    chars = word.decode("utf-8")
    return {word, *(chars[:n].encode() for n in BEGINNINGS)}


def learn_lexicons(labelled: DataFrame, folds: int) -> list[frozenset[bytes]]:
    """Beginnings of words that mark toxic texts, learned without each ``fold`` in
    turn, and last from all rows. ``labelled`` has ``text``, ``toxic`` and
    ``fold``."""

    def count(batches):
        n = defaultdict(Counter)
        for batch in batches:
            for toxic, fold, text in zip(batch.toxic, batch.fold, batch.text):
                n[toxic, fold].update({b for w in set(words(text)) for b in beginnings(w)})
        for (toxic, fold), counts in n.items():
            yield pd.DataFrame({"term": list(counts), "toxic": toxic, "fold": fold, "n": list(counts.values())})

    rows = labelled.select(F.col("toxic").cast("int").alias("toxic"), "fold", F.col("text").cast("string").cast("binary").alias("text"))
    texts = {(r.toxic, r.fold): r["count"] for r in rows.groupBy("toxic", "fold").count().collect()}
    of = lambda toxic, left_out: F.sum(F.when((F.col("toxic") == toxic) & (F.col("fold") != left_out), F.col("n")).otherwise(0))
    marks, counted = [], []
    for left_out in [*range(folds), folds]:
        total = [sum(n for (toxic, fold), n in texts.items() if toxic == t and fold != left_out) for t in (0, 1)]
        if not all(total):
            marks.append(F.lit(False))
            continue
        share, p, q = F.lit(total[1] / sum(total)), F.col(f"p{left_out}"), F.col(f"q{left_out}")
        counted += [of(1, left_out).alias(f"p{left_out}"), of(0, left_out).alias(f"q{left_out}")]
        n = F.nullif(p + q, F.lit(0))
        ratio = p * F.ln(p / n / share) + F.when(q > 0, q * F.ln(q / n / (1 - share))).otherwise(0.0)
        marks.append(F.coalesce((p >= LEARN_SHARE * n) & (ratio >= LEARN_FROM), F.lit(False)))
    if not counted:
        return [frozenset()] * (folds + 1)
    counts = rows.mapInPandas(count, "term binary, toxic int, fold int, n long").groupBy("term").agg(*counted)
    # The labelled rows are bounded, and with them what they can teach.
    found = counts.select("term", F.array(*marks).alias("marks")).where(F.array_contains("marks", True)).collect()
    return [frozenset(bytes(r.term) for r in found if r.marks[i]) for i in range(folds + 1)]


class _Marked(dict):
    """Whether a word begins as a learned one does, for words met so far."""

    def __init__(self, learned: frozenset[bytes]) -> None:
        self.learned = learned

    def __missing__(self, word: bytes) -> bool:
        self[word] = found = not self.learned.isdisjoint(beginnings(word))
        return found


def features(text: bytes | None, marked: _Marked) -> list[float]:
    """Dense features of a whole UTF-8 text. Null counts as empty."""
    text = text or b""
    found = words(text)
    n, size = max(1, len(found)), max(1, len(text))
    held = [i for i, is_marked in enumerate(map(marked.__getitem__, found)) if is_marked]
    different = len({found[i] for i in held})
    close = sum(not _ADDRESS.isdisjoint(found[max(0, i - NEAR):i + NEAR + 1]) for i in held)
    disguised = _DISGUISED.findall(text)
    hidden = sum(marked[w.translate(_PLAIN).lower()] for w in disguised)
    share = lambda signs: (size - len(text.translate(None, signs))) / size if text else 0.0
    return [float(different), float(len(held)), 1000 * len(held) / n, float(close), 1000 * close / n, 1000 * len(disguised) / n, float(hidden),
            share(_UPPER), share(_PUNCTUATION), 1000 * text.count(b"!") / size, float(np.log1p(len(found)))]


def features_column(text: Column, learned: frozenset[bytes]) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        marked = _Marked(learned)
        return pd.Series([features(t, marked) for t in texts], dtype=object)

    return of(text.cast("string").cast("binary"))


class ToxicityModel:
    """A learned lexicon, trees and their calibration. Without labelled texts of
    both kinds every score is 0."""

    def __init__(self, learned: frozenset[bytes] = frozenset(), trees=None, calibration=None) -> None:
        self.learned, self.trees, self.calibration = learned, trees, calibration

    def score(self, df: DataFrame, features_col: str, score_col: str) -> DataFrame:
        """Replace the array ``features_col`` by ``score_col``."""
        if self.trees is None:
            return df.withColumn(score_col, F.lit(0.0)).drop(features_col)
        vector, plain = self.trees.getOrDefault("featuresCol"), self.calibration.getOrDefault("featuresCol")
        out = self.trees.transform(df.withColumn(vector, array_to_vector(features_col)))
        out = self.calibration.transform(out.withColumn(plain, vector_to_array(self.trees.getOrDefault("rawPredictionCol"))[1]))
        score = F.least(F.greatest(F.col(self.calibration.getOrDefault("predictionCol")), F.lit(0.0)), F.lit(1.0))
        return out.withColumn(score_col, score).select(*[c for c in df.columns if c != features_col], score_col)


def held_out(key: Column) -> Column:
    """True for the quarter of keys whose labels no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, seed: int = 7) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents that are not held out, chosen
    by a hash of their id. Three in four of them give the lexicon and grow the
    trees, the others calibrate. The former are split into ``FOLDS``, and each is
    shown to the trees with the lexicon that the others teach. An id labelled several times counts as toxic if
    any label says so; rows without an id or a label teach nothing."""
    order = F.xxhash64("id", F.lit(seed))
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").alias("toxic")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = known.join(texts.select("id").distinct(), "id", "left_semi").orderBy(order, "id").limit(rows).checkpoint()
    # At most ``rows`` ids and labels, so every task can hold them.
    part = F.when(F.pmod(order, F.lit(4)) == 0, FOLDS).otherwise(F.pmod(F.shiftright(order, 2), F.lit(FOLDS)).cast("int"))
    chosen = texts.join(F.broadcast(known), "id").withColumn("fold", part).checkpoint()
    lexicons = learn_lexicons(chosen.where(F.col("fold") < FOLDS), FOLDS)
    learned = lexicons[-1]
    cases = reduce(DataFrame.unionByName, [
        chosen.where(F.col("fold") == fold).select(array_to_vector(features_column(F.col("text"), terms)).alias("_tox_features"),
                                                   F.col("toxic").cast("double").alias("label"), (F.col("fold") == FOLDS).alias("held"))
        for fold, terms in enumerate(lexicons)]).checkpoint()
    grow, calibrate = cases.where(~F.col("held")), cases.where("held")
    if grow.select("label").distinct().count() < 2 or calibrate.isEmpty():
        return ToxicityModel()
    trees = (GBTClassifier(featuresCol="_tox_features", labelCol="label", predictionCol="_tox_class", maxDepth=3, maxIter=20,
                           stepSize=0.2, minInstancesPerNode=5, maxBins=64, seed=seed)
             .setRawPredictionCol("_tox_raw").setProbabilityCol("_tox_probability").fit(grow))
    margin = trees.transform(calibrate).withColumn("_tox_margin", vector_to_array("_tox_raw")[1])
    calibration = IsotonicRegression(featuresCol="_tox_margin", labelCol="label", predictionCol="_tox_calibrated").fit(margin)
    return ToxicityModel(learned, trees, calibration)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``held_out``, ``score``
    (0 to 1) and ``predicted``. A null text is scored as an empty one."""
    shared_dir(docs.sparkSession)
    model = train(docs, labels)
    featured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), features_column(F.col("text"), model.learned).alias("features"))
    return model.score(featured, "features", "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones, with a model fitted on its own labelled
    rows."""
    shared_dir(docs.sparkSession)
    model = train(docs, labels)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), features_column(F.col("text"), model.learned).alias("features"))
    return model.score(rows, "features", "score").where(F.col("score") < THRESHOLD).select("doc.*")
