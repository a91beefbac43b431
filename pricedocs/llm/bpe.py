"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Merging a byte string always leaves the same tokens, so each of its prefixes has
exactly one valid last token: the one that stays apart from the last token of the
prefix before it when the two are merged together. Walking the prefixes once finds
that token for every length, and following the tokens back from the end gives the
encoding. The table of last tokens also makes appends exact and lets an edit reuse
everything before it, and after it once the table agrees again.

Null texts encode as empty, to no tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.batches import prepare_session

# The published split pattern of the rank files: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces, prefixes of pieces and pairs of tokens that a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
REMEMBERED_PREFIXES = 700_000
REMEMBERED_PAIRS = 500_000
# Longer pieces get a table of their own, so that memory stays in proportion to the text.
SHORT_PIECE = 48


class Vocabulary:
    """Token ranks, with the question that decides encodings: do two tokens stay apart?"""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks), default=0)
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._last: dict[bytes, bytes] = {b"": b""}
        self._split = regex.compile(SPLIT_PATTERN)

    def merged(self, data: bytes) -> list[bytes]:
        """Merge the lowest-ranked neighbours until none can merge."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i)
                           for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            wanted = [left, right] if left else [right]
            known = self._apart[left, right] = self.merged(left + right) == wanted
        return known

    def last_token(self, prefix: bytes) -> bytes:
        """The one valid last token of a short piece's prefix; words share most prefixes."""
        known = self._last.get(prefix)
        if known is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = prefix[start:]
                if token in self.ranks and self.stay_apart(self.last_token(prefix[:start]), token):
                    known = self._last[prefix] = token
                    break
            else:
                raise ValueError(f"the vocabulary lacks a byte of {prefix!r}")
        return known

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        if data in self.ranks:
            return (self.ranks[data],)
        if len(data) > SHORT_PIECE:
            return tuple(PrefixTable(self, data).ids())
        if len(self._last) > REMEMBERED_PREFIXES:
            self._last = {b"": b""}
        ids = []
        while data:
            token = self.last_token(data)
            ids.append(self.ranks[token])
            data = data[:-len(token)]
        return tuple(ids[::-1])

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        pieces = self._pieces
        for piece in self._split.findall(text):
            found = pieces.get(piece)
            if found is None:
                if len(pieces) >= REMEMBERED_PIECES:
                    pieces.clear()
                found = pieces[piece] = self.encode_piece(piece.encode("utf-8", "surrogatepass"))
            ids += found
        return ids

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [b""]
        self.append(data)

    def _last_token(self, end: int) -> bytes:
        ranks, apart = self.vocabulary.ranks, self.vocabulary.stay_apart
        for start in range(max(0, end - self.vocabulary.longest), end):
            token = self.data[start:end]
            if token in ranks and apart(self.last[start], token):
                return token
        raise ValueError(f"the vocabulary lacks the byte {self.data[end - 1:end]!r}")

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``stop``.

        A prefix's last token depends only on the last tokens within the longest token
        before it. Once that many in a row are as they were, the rest are too.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            unchanged = end > start + len(new) and self.last[end] == old[end - shift]
            same = same + 1 if unchanged else 0
            if same > self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                return

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


@functools.lru_cache(maxsize=1)
def _vocabulary_of(rank_lines: bytes) -> Vocabulary:
    return Vocabulary(rank_lines)


def _vocabulary(rank_lines: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast rank file, built once per Python worker."""
    return _vocabulary_of(rank_lines.value)


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a rank file (about 1 MB, fixed by the vocabulary) to the executors.

    ``path`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names.
    """
    prepare_session(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, rank_lines: Broadcast) -> Column:
    """Token ids of a text column, as an array; null texts give an empty array."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(rank_lines)
        for texts in batches:
            yield pd.Series([vocabulary.encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, rank_lines: Broadcast) -> Column:
    """Bytes that token ids stand for."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(rank_lines)
        for rows in batches:
            yield pd.Series([vocabulary.decode(r.tolist()) for r in rows], dtype=object)

    return decoded(ids)


def token_digests(text: Column, rank_lines: Broadcast) -> Column:
    """Number of a text's token ids, their digest and that of the bytes they decode to.

    Only these three come back from Python, where one vocabulary encodes and decodes.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(rank_lines)
        for texts in batches:
            rows = []
            for text in texts:
                ids = vocabulary.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(vocabulary.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = load_ranks(spark)
    return (spark.read.parquet(f"{sf_dir}/documents.parquet")
            .select("doc_id", token_digests(F.col("text"), ranks).alias("digests"))
            .select("doc_id", "digests.*"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each row's text, their number, and whether they decode to that text."""
    ranks = load_ranks(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (docs.select("doc_id", "text", encode(F.col("text"), ranks).alias("token_ids"))
            .select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                    (decode(F.col("token_ids"), ranks) == text).alias("decodes_back")))
