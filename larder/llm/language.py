"""Language identification by Bayesian evidence fusion.

Three kinds of evidence are multiplied for every text:

- the likelihood of its letter trigrams in each language;
- the language its markup or its metadata declares, weighted by how often such
  declarations agree with the texts;
- the languages of its host. A host's prior is smoothed towards that of its
  address suffix (``de`` of ``example.de``), and that towards the whole corpus.

Beside the learned languages, a text may be in an unknown one, or no language at
all. There every trigram is equally likely. The learned languages keep a small
share for such trigrams, so a few odd words do not make a text unknown, whatever
the size of the corpus.

All counts come from grouped aggregations over every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import free_name

#: Hashed trigrams that are told apart.
BUCKETS = 1 << 14
#: Trigrams after which a longer text adds little certainty: neighbouring
#: trigrams are not independent.
CERTAIN_AFTER = 60
#: Imaginary rows of the level above that smooth a host's or a suffix's counts.
SMOOTHING = 20.0
#: Share of a learned language's trigrams that may be any.
ANY_TRIGRAM = 0.03
#: Prior of a text in none of the learned languages.
UNKNOWN = 0.01
#: Least posterior of an accepted language.
CONFIDENCE = 0.5
#: Shares of the corpus into which the texts of large hosts are split.
SPREAD = 1000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def trigrams(text: bytes | None) -> np.ndarray:
    """Bucket of each trigram of a UTF-8 text's letters, word borders included;
    none if it has no letters."""
    found = text.translate(_LETTERS).split() if text else []
    if not found:
        return np.zeros(0, np.int64)
    b = np.frombuffer(b" " + b" ".join(found) + b" ", np.uint8).astype(np.uint32)
    return (((b[:-2] * 31 + b[1:-1]) * 131 + b[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def _utf8(column: str) -> Column:
    return F.col(column).cast("string").cast("binary")


def _tag(column: Column) -> Column:
    """``en`` of ``en``, ``EN`` or ``en-GB``; null without letters."""
    return F.nullif(F.lower(F.regexp_extract(column.cast("string"), r"^\s*([A-Za-z]+)", 1)), F.lit(""))


@dataclass
class TextModel:
    """Log-likelihood of each trigram bucket in each language, and last in an
    unknown one. A language takes 128 KB."""

    languages: list[str]
    table: np.ndarray

    def scores(self, text: bytes | None) -> np.ndarray | None:
        at = trigrams(text)
        if not len(at) or not self.languages:
            return None
        mean = (np.bincount(at, minlength=BUCKETS) @ self.table if len(at) > BUCKETS else self.table[at].sum(0)) / len(at)
        return (mean - mean.max()) * len(at) / (1 + len(at) / CERTAIN_AFTER)


def train_text_model(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> TextModel:
    """Count the trigrams of every text by its labelled language (``en`` for
    ``en-GB`` too). Every label is learned; rows without label or letters teach
    nothing."""
    labelled = texts.select(_tag(F.col(lang_col)).alias("lang"), _utf8(text_col).alias("text")).where("lang is not null")

    def count(batches):
        total = {}
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                if len(at := trigrams(text)):
                    total[lang] = total.get(lang, 0) + np.bincount(at, minlength=BUCKETS)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

    # At most as many rows as languages x buckets, however large the corpus.
    found = (labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
             .agg(F.sum("n").alias("n")).toPandas())
    languages, column = np.unique(found.lang.to_numpy(str), return_inverse=True)
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found.bucket.to_numpy(int), column] = found.n
    learned = (1 - ANY_TRIGRAM) * (counts + 0.1) / (counts.sum(0) + 0.1 * BUCKETS) + ANY_TRIGRAM / BUCKETS
    return TextModel(languages.tolist(), np.log(np.hstack([learned, np.full((BUCKETS, 1), 1 / BUCKETS)])))


def _per_language(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``counts`` by ``keys``, with the texts of each language as one array of
    pairs, as long as there are languages at most."""
    n = counts.groupBy(*keys, "best").agg(F.sum("n").alias("n"))
    pairs = F.collect_list(F.when(F.col("best").isNotNull(), F.struct("best", "n")))
    return n.groupBy(*keys).agg(pairs.alias(name), F.sum("n").alias("rows"))


def identify(texts: DataFrame, model: TextModel, text: str = "text", declared: str | None = None, host: str | None = None,
             suffix: str | None = None) -> DataFrame:
    """``texts`` with two more columns, ``language`` and ``confidence`` (its
    posterior); they replace columns of these names. ``language`` is the likeliest
    learned one; below ``CONFIDENCE`` the text is rather in another language or
    letter junk. A text without letters has no language and confidence 0. A missing declaration, host or suffix is no
    evidence, and one that the corpus does not have elsewhere is weak evidence.
    ``declared`` names a column with language tags such as ``en`` or ``en-GB``."""
    langs = model.languages
    if not langs:
        return texts.withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(0.0)})

    @F.pandas_udf("int")
    def likeliest(column: pd.Series) -> pd.Series:
        """Number of the learned language that the text alone speaks for, if any."""
        best = [None if (s := model.scores(t)) is None or s.argmax() == len(langs) else int(s.argmax()) for t in column]
        return pd.Series(best, dtype="Int32")

    tag, site, end, piece, found = (free_name(texts, f"_{n}") for n in ("declared", "host", "suffix", "piece", "found"))
    given = lambda name: F.col(name).cast("string") if name else F.lit(None).cast("string")
    said = _tag(given(declared))
    rows = texts.withColumns({
        site: F.coalesce(given(host), F.lit("")), end: F.coalesce(given(suffix), F.lit("")),
        tag: F.when(said.isin(*langs), said).when(said != "", "other")})
    counts = (rows.select(likeliest(_utf8(text)).alias("best"), F.col(site).alias("site"), F.col(end).alias("end"), F.col(tag).alias("tag"))
              .groupBy("site", "end", "tag", "best").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    # How languages are declared: at most (languages + 2) x (languages + 1) rows.
    whole, declarations, total = np.ones(len(langs)), {}, 0
    for r in counts.groupBy("tag", "best").agg(F.sum("n").alias("n")).collect():
        total += r.n
        if r.best is not None:
            whole[r.best] += r.n
        if r.tag is not None:
            n = declarations.setdefault(r.tag, np.zeros(len(langs)))
            if r.best is not None:
                n[r.best] += r.n
    whole /= whole.sum()
    per_language = sum(declarations.values(), np.zeros(len(langs)))
    any_tag = -np.log(len(langs) + 1)  # an unknown language may be declared as any
    weights = {name: np.append(np.log((n + 1) / (per_language + len(langs) + 1)), any_tag) for name, n in declarations.items()}

    def smoothed(above: np.ndarray, at, n) -> np.ndarray:
        p = SMOOTHING * above
        p[at] += n
        return p / p.sum()

    @F.pandas_udf("language string, confidence double")
    def fuse(column: pd.Series, tags: pd.Series, h_at: pd.Series, h_n: pd.Series, s_at: pd.Series, s_n: pd.Series) -> pd.DataFrame:
        out = []
        for t, name, host_at, host_n, suffix_at, suffix_n in zip(column, tags, h_at, h_n, s_at, s_n):
            score = model.scores(t)
            if score is None:
                out.append((None, 0.0))
                continue
            prior = smoothed(smoothed(whole, suffix_at, suffix_n), host_at, host_n)
            score = score + weights.get(name, 0.0) + np.log(np.append(prior, UNKNOWN))
            best = int(score[:-1].argmax())
            out.append((langs[best], float(1 / np.exp(score - score[best]).sum())))
        return pd.DataFrame(out, columns=["language", "confidence"])

    suffixes = _per_language(counts, ["end"], "of_suffix").drop("rows")
    hosts = _per_language(counts, ["site", "end"], "of_host").join(suffixes, "end")
    # A host with many texts is met in several pieces, so that no task gets more
    # than a small share of the corpus. Fewer than SPREAD hosts can be that large.
    hosts = hosts.withColumn("pieces", F.ceil(F.col("rows") * SPREAD / max(total, 1)).cast("int"))
    large = F.broadcast(hosts.where("pieces > 1").select(F.col("site").alias(site), F.col("end").alias(end), F.col("pieces").alias(piece)))
    hashable = [F.col(c) for c, kind in texts.dtypes if "map<" not in kind and "variant" not in kind]
    rows = rows.join(large, [site, end], "left").withColumn(
        piece, F.pmod(F.xxhash64(*hashable), F.coalesce(piece, F.lit(1))).cast("int"))
    hosts = hosts.select(F.col("site").alias(site), F.col("end").alias(end), F.struct("of_host", "of_suffix").alias(found),
                         F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias(piece))
    seen = lambda level, field: F.col(f"{found}.{level}.{field}")
    # Not to be run again for a filter on its result.
    fused = fuse.asNondeterministic()(_utf8(text), F.col(tag), seen("of_host", "best"), seen("of_host", "n"),
                                      seen("of_suffix", "best"), seen("of_suffix", "n"))
    return (rows.join(hosts, [site, end, piece]).withColumn(found, fused)
            .withColumns({"language": F.col(f"{found}.language"), "confidence": F.col(f"{found}.confidence")})
            .drop(tag, site, end, piece, found))


def declared_in_markup(html: Column) -> Column:
    """The ``lang`` attribute of a page's ``html`` element; empty if none."""
    return F.regexp_extract(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", 1)


def text_of_markup(html: Column) -> Column:
    """A page's text: scripts, styles, tags and character references go."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")
