"""Token counts without token ids.

Each document becomes a table of its distinct words and their frequencies. The
tokenizer sees every distinct word of a partition once, and its piece count is
joined to the frequencies and summed by document. This holds for tokenizers that split text at white space and drop it, so that a text has as
many tokens as its words have together.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.common import tokenizer_file

#: Tokens that fit a training sequence.
LIMIT = 2048
#: Characters of text whose words are counted together.
_CHARS = 4_000_000
#: Distinct words whose piece counts a task remembers before it starts anew.
_KNOWN = 1_000_000

# Unicode white space. str.split() would also split at the separators U+001C-1F.
_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


@functools.lru_cache(maxsize=2)
def _tokenizer(file: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_str(file.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: list[str], tokenizer: Tokenizer, known: dict[str, int] | None = None) -> np.ndarray:
    """Tokens of each text, from the piece counts of the distinct words.
    ``known`` holds the counts of words met before, and gets the new ones."""
    known = {} if known is None else known
    frequencies = [Counter(_SPACE.split(t)) for t in texts]
    new = list({w for f in frequencies for w in f if w not in known})
    for i in range(0, len(new), 10_000):
        part = new[i:i + 10_000]
        encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
        known.update(zip(part, map(len, encoded)))
    return np.array([sum(map(mul, f.values(), map(known.__getitem__, f))) for f in frequencies], np.int64)


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str = "word_bpe_49k.json",
                 folder: str | None = None, limit: int = LIMIT) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``. Null and empty texts have none."""
    file = tokenizer_file(tokenizer, folder)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            part = batch.text.str.len().cumsum() // _CHARS
            for _, rows in batch.groupby(part.to_numpy()):
                if len(known) > _KNOWN:
                    known.clear()
                yield rows[["doc_id", "n_bytes"]].assign(n_tokens=count_tokens(rows.text.tolist(), _tokenizer(file), known))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return counted.mapInPandas(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
