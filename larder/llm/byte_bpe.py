"""Byte-level BPE encoding and decoding in SQL, run by DuckDB in each partition.

A text is cut into words by the tokenizer's pattern. Each distinct word becomes
rows of (word, position, token, next token), one for each byte at first. A
recursive query joins neighbouring tokens to the merge table, contracts the leftmost pair of
lowest rank in every word, and repeats that until no word has a pair left.
Decoding joins tokens to their bytes and aggregates them in order.

A worker remembers what it has looked up, and forgets all of it when that
grows beyond ``KNOWN_WORDS``. Frequent words are soon known again.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import slices, tokenizer_file

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that a worker remembers, and words in one query.
KNOWN_WORDS, QUERY_WORDS = 300_000, 20_000
#: Bytes of text handled together.
_BYTES = 2_000_000

# Runs between white space with the one space before them, and white space. The
# pattern never joins text across these borders, so each distinct run is cut
# only once. White space is Unicode's, which Python's \s exceeds by U+001C-1F.
_S = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_RUNS = re.compile(f" ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+")

_CONTRACT = """
with recursive parts(word, pos, token, next, done) as (
    select word, pos, token, next, false from letters
    union all (
        with live as materialized (select word, pos, token, next from parts where not done),
        best as materialized (
            -- lowest rank first, then leftmost: a token's id is its rank
            select l.word, min((m.token::bigint << 32) | l.pos) as pair
            from live l join merges m on m.pair = (l.token::bigint << 32 | l.next)
            group by l.word),
        found as (
            select p.*, (pair & 4294967295)::int as spot, (pair >> 32)::int as merged from live p left join best b on b.word = p.word)
        -- the right token of the pair becomes the merged one and moves to its place
        select word, case when pos > spot then pos - 1 else pos end, case when pos = spot + 1 then merged else token end,
               case when pos = spot - 1 then merged else next end, spot is null
        from found where spot is null or pos <> spot)
)
select word, list(token order by pos) as tokens from parts where done group by word
"""

_SPELL = """
select unhex(string_agg(spelling, '' order by pos)) as spelling
from piece_tokens join vocabulary using (token) group by piece order by piece
"""


class _Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class Codec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, file: bytes, pattern: str = PATTERN) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines()) if a}
        merges = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", {"pair": np.array([m[0] for m in merges], np.int64), "token": [m[1] for m in merges]})
        self._table("vocabulary", {"token": list(ranks.values()), "spelling": [t.hex() for t in ranks]})
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.opens = np.zeros(max(ranks.values()) + 1, bool)  # tokens that start with a space
        self.opens[[r for t, r in ranks.items() if t[:1] == b" "]] = True
        self.pattern = regex.compile(pattern)
        self.runs, self.run_tokens = _Numbered(), []
        self.words: dict[bytes, bytes] = {}
        self.spelled: dict[int, bytes] = {}

    def _table(self, name: str, columns: dict) -> None:
        table = pa.table({c: v if isinstance(v, (pa.Array, np.ndarray)) else pa.array(v, pa.string() if isinstance(v[0], str) else pa.int32())
                          for c, v in columns.items()})
        self.db.register("given", table)
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def _contracted(self, found: list[bytes]) -> dict[bytes, bytes]:
        """The tokens of each word, as the bytes of 32-bit numbers."""
        out = {}
        for i in range(0, len(found), QUERY_WORDS):
            part = found[i:i + QUERY_WORDS]
            length = np.fromiter(map(len, part), np.int64, len(part))
            number = np.repeat(np.arange(len(part), dtype=np.int32), length)
            place = (np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)).astype(np.int32)
            token = self.byte[np.frombuffer(b"".join(part), np.uint8)]
            following = np.append(token[1:], np.int32(-1))
            following[np.cumsum(length) - 1] = -1
            self._table("letters", {"word": number, "pos": place, "token": token, "next": following})
            table = self.db.sql(_CONTRACT).to_arrow_table()
            tokens = table["tokens"].combine_chunks()
            ends, flat = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<i4").tobytes()
            for word, a, b in zip(table["word"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                out[part[word]] = flat[4 * a:4 * b]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.runs) > KNOWN_WORDS:
            self.runs, self.run_tokens, self.words = _Numbered(), [], {}
        found = [list(map(self.runs.__getitem__, _RUNS.findall(t))) for t in texts]
        cut = [[w.encode("utf-8") for w in self.pattern.findall(r)] for r in islice(self.runs, len(self.run_tokens), None)]
        self.words.update(self._contracted(list({w for ws in cut for w in ws if w not in self.words})))
        self.run_tokens += [b"".join(map(self.words.__getitem__, ws)) for ws in cut]
        return [np.frombuffer(b"".join(map(self.run_tokens.__getitem__, runs)), "<i4") for runs in found]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of token ids spells.

        Sequences are cut before each token that starts with a space and after
        at most three. Such a piece fits into one number, so that equal ones are
        spelled once."""
        if len(self.spelled) > KNOWN_WORDS:
            self.spelled = {}
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
        place = np.arange(len(flat))
        opens = self.opens[flat]
        opens[ends[:-1][ends[:-1] < len(flat)]] = True
        starts = np.flatnonzero((place - np.maximum.accumulate(np.where(opens, place, 0))) % 3 == 0)
        length = np.diff(starts, append=len(flat))
        after = np.r_[flat + 1, 0, 0]  # 0: no token
        piece = after[starts] | np.where(length > 1, after[starts + 1], 0) << 21 | np.where(length > 2, after[starts + 2], 0) << 42
        distinct, which = np.unique(piece, return_inverse=True)
        new = np.array([p for p in distinct.tolist() if p not in self.spelled], np.int64)
        for i in range(0, len(new), QUERY_WORDS):
            part = new[i:i + QUERY_WORDS]
            tokens = np.stack([part >> shift & (1 << 21) - 1 for shift in (0, 21, 42)], axis=1)
            number, pos = np.nonzero(tokens)
            self._table("piece_tokens", {"piece": number, "pos": pos, "token": tokens[number, pos] - 1})
            self.spelled.update(zip(part.tolist(), self.db.sql(_SPELL).to_arrow_table()["spelling"].to_pylist()))
        spelled = np.array([*map(self.spelled.__getitem__, distinct.tolist()), None], object)[which].tolist()
        cuts = np.searchsorted(starts, ends).tolist()
        return [b"".join(spelled[a:b]) for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def codec(file: bytes, pattern: str = PATTERN) -> Codec:
    return Codec(file, pattern)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).astype(np.int32))


def _keyed(df: DataFrame, id_col: str, *columns) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("doc_id"), *columns)


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = "byte_bpe_50k.tiktoken",
           folder: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) for each row of ``docs``. With
    ``decoded``, also the bytes that the tokens spell. Null and empty texts have
    no tokens. A word takes up to as many steps as it has bytes."""
    file = tokenizer_file(vocabulary, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(file)
        for ids, texts in slices(batches, _BYTES):
            tokens = own.encode(texts)
            columns = {"doc_id": ids, "tokens": _lists(tokens)}
            if decoded:
                columns["decoded"] = pa.array(own.decode(tokens), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    return _keyed(docs, id_col, text).mapInArrow(run, "doc_id long, tokens array<int>" + ", decoded binary" * decoded)


def decode(tokens: DataFrame, id_col: str = "doc_id", tokens_col: str = "tokens", vocabulary: str = "byte_bpe_50k.tiktoken",
           folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``decoded`` (bytes) for each row of token ids; no tokens
    and null spell nothing."""
    file = tokenizer_file(vocabulary, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values, "<i4") for x in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "decoded": pa.array(codec(file).decode(ids), pa.binary())})

    given = F.coalesce(F.col(tokens_col).cast("array<int>"), F.array().cast("array<int>")).alias("tokens")
    return _keyed(tokens, id_col, given).mapInArrow(run, "doc_id long, decoded binary")


def token_digests(round_trip: DataFrame) -> DataFrame:
    """Check sums of ``encode(..., decoded=True)``: the number of tokens, their
    ids as text joined by a space, and the bytes they spell."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return round_trip.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                             F.sha2("decoded", 256).alias("decoded_sha256"))
