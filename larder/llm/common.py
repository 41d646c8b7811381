"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Maps a byte of UTF-8 text to itself if words hold it (digits, letters, every
# byte of a non-ASCII character), A-Z to lower case, and the rest to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of
    non-ASCII characters, with A-Z lower-cased. Null has none."""
    return text.translate(_WORD_BYTES).split() if text else []


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file in ``folder`` (default: the folder
    that the environment variable ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids (first column) and texts (second) of about ``size`` bytes of text at
    a time. A longer text comes alone."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.column(0)[a:b], batch.column(1)[a:b].to_pylist()
