"""URL filter: host and path rules, then a weighted vocabulary.

A rule decides for its host, all its subdomains and the paths that start with
its own; the longest rule wins. Where none fits, an Aho-Corasick automaton finds
the vocabulary's terms in the URL. A term counts only between characters that
are no letters or digits. Strict terms carry the full weight, soft ones a part
of it, each distinct term once; a URL whose weight reaches 1 is blocked.
"""

from __future__ import annotations

import functools

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path) of the rules in force.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: One of these blocks a URL.
STRICT = ("porn", "porno", "pornhub", "xxx", "hentai", "camgirls", "escorts", "sexcam", "warez", "keygen")
#: Several different ones of these do.
SOFT = ("adult", "sex", "sexy", "nude", "naked", "erotic", "dating", "casino", "poker", "betting", "gambling", "slots",
        "jackpot", "viagra", "cialis", "torrent", "crack", "serial", "cheap", "pills")
#: Different soft terms that block a URL.
SOFT_LIMIT = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to a ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty without ``://`` and for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@functools.cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...], soft_limit: int) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, weight in ((soft, 1 / soft_limit), (strict, 1.0)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def url_weight(url: str | None, strict=STRICT, soft=SOFT, soft_limit: int = SOFT_LIMIT) -> float:
    """Summed weight of the distinct terms in a URL."""
    if not url:
        return 0.0
    url, seen = url.lower(), {}
    for end, (term, weight) in _automaton(tuple(strict), tuple(soft), soft_limit).iter(url):
        start = end - len(term) + 1
        if not (start and url[start - 1].isalnum()) and not url[end + 1:end + 2].isalnum():
            seen[term] = weight
    return sum(seen.values())


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES, strict=STRICT, soft=SOFT,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """One row for each row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the one that decided, else null), ``verdict``
    (``allow`` or ``block``) and ``weight`` of its terms. A null URL, or one
    without ``://``, has an empty host and path, so no rule fits it. Of equally
    long rules the one with the longer host wins."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))

    @F.pandas_udf("double")
    def weigh(urls: pd.Series) -> pd.Series:
        return pd.Series([url_weight(u, strict, soft, soft_limit) for u in urls], dtype=float)

    rule = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in reversed(longest_first):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(rule)
    url = F.col(url_col).cast("string")
    judged = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), weigh(url).alias("weight"))
    own = F.when(F.col("weight") >= 1 - 1e-9, "block").otherwise("allow")
    return judged.withColumn("by", rule).select("page_id", "host", "path", F.col("by.rule").alias("rule"),
                                                F.coalesce("by.verdict", own).alias("verdict"), "weight")
