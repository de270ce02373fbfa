"""Byte-level BPE: whole texts to token ids and back.

A split pattern cuts a text into pieces and each piece is encoded on its own.
Within a piece, an Aho-Corasick automaton over the vocabulary (bytes mapped to
Latin-1 characters) gives the longest token that starts at each byte.  The
encoder walks from left to right with those longest tokens, steps down to
shorter ones where two neighbours would have merged differently, and marks
positions that lead nowhere, so no position is tried twice.  Whether two tokens
may stand side by side is worked out once, from the merges at their border, and
then remembered.  The result is the token sequence that repeated merging by rank gives.

Ids are kept packed: little-endian unsigned 32-bit integers in one binary value,
the layout that training loaders map into memory.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.texts import each
from tidings.tables import read_table

#: Cuts a text into contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of the pieces, and token pairs, that a worker remembers; memory bounds that never change a result.
REMEMBERED_CHARS = 1_500_000
REMEMBERED_PAIRS = 300_000
LONGEST_REMEMBERED = 100


class BytePairCoder:
    """Encodes and decodes with one vocabulary, given as lines of base64 token and rank."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        entries = [line.split() for line in rank_lines.splitlines() if line.strip()]
        self.rank = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in entries}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.token_bytes = {rank: token.encode("latin-1") for rank, token in self.token.items()}
        self.size = {rank: len(token) for rank, token in self.token.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.split = regex.compile(pattern).findall
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.edge = lru_cache(None)(self._edge)
        self.shorter = lru_cache(None)(self._shorter)
        self.pieces = _PieceIds(self)

    def last_merge(self, token: str) -> tuple[str, str]:
        """The two tokens whose merge makes this one, found by merging its bytes in rank order."""
        parts = list(token)
        while len(parts) > 2:
            _, at = min((self.rank.get(a + b, len(self.rank)), i) for i, (a, b) in enumerate(pairwise(parts)))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a token while it is merged from its bytes, and the rank that ends each state."""
        token, ends, states = self.token[rank], float("inf"), []
        while True:
            states.append((token, ends))
            if len(token) == 1:
                return states[::-1]
            ends = self.rank[token]
            token = self.last_merge(token)[side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the border between two tokens survives merging: no pair across it ever has its turn."""
        before, after = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while i < len(before) and j < len(after):
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.rank.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:  # of equal ranks, the leftmost merges first
                return False
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
        return True

    def _shorter(self, rank: int) -> int | None:
        """The longest token that is a proper prefix of the given one."""
        token = self.token[rank]
        return next((self.rank[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.rank), None)

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, whose bytes are given as Latin-1 characters."""
        if piece in self.rank:
            return [self.rank[piece]]
        size, fits, shorter, length = self.size, self.fits, self.shorter, len(piece)
        longest: list[int | None] = [None] * (length + 1)
        for end, rank in self.automaton.iter(piece):
            longest[end - size[rank] + 1] = rank  # matches come by their end, so the longest comes last
        closed = bytearray(length + 1)
        out: list[int] = []
        at, candidate, last = 0, longest[0], None
        while at < length:
            while candidate is not None:
                end = at + size[candidate]
                if not closed[end] and (last is None or fits(last, candidate)):
                    break
                candidate = shorter(candidate)
            if candidate is not None:
                out.append(candidate)
                at, last, candidate = end, candidate, longest[end]
            elif last is None:
                raise ValueError("the vocabulary has no token for some byte of this text")
            else:
                closed[at] = 1
                candidate = out.pop()
                at -= size[candidate]
                last = out[-1] if out else None
        return out

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        return b"".join(map(self.pieces.__getitem__, self.split(text or "")))

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


class _PieceIds(dict):
    """Packed ids by piece, worked out on first use.

    When the pieces grow past their bound, those used since the last time stay at hand and older ones are forgotten.
    """

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder = coder
        self.chars = 0
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.coder.encode_piece(piece.encode("utf-8").decode("latin-1"))
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_REMEMBERED:
            if self.chars > REMEMBERED_CHARS:
                self.older, self.chars = dict(self), 0
                self.clear()
            self[piece] = packed
            self.chars += len(piece)
        return packed


@lru_cache(2)
def _coder(rank_lines: bytes, pattern: str) -> BytePairCoder:
    """One coder for each worker process and vocabulary."""
    return BytePairCoder(rank_lines, pattern)


class Vocabulary:
    """A rank file, read once by the driver and broadcast (its size is that of the file)."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self.lines: Broadcast[bytes] = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def ids(self, text: str | Column) -> Column:
        """Packed token ids of a text column; a null text counts as empty."""
        lines, pattern = self.lines, self.pattern

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(map(_coder(lines.value, pattern).encode, each(texts)), pa.binary())

        return encode.asNondeterministic()(text)  # or else Spark may encode again for each use of the column

    def digests(self, text: str | Column) -> Column:
        """(n_tokens, ids_sha256, decoded_sha256): a text is encoded and its ids are decoded again; only digests of both leave the task."""
        lines, pattern = self.lines, self.pattern

        @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def both(texts: pa.Array) -> pa.Array:
            coder = _coder(lines.value, pattern)
            rows = ((len(ids) // 4, sha256(ids).hexdigest(), sha256(coder.decode(ids)).hexdigest()) for ids in map(coder.encode, each(texts)))
            columns = zip(*rows, strict=True) if len(texts) else ([], [], [])
            kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
            return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

        return both.asNondeterministic()(text)

    def decoded(self, ids: str | Column) -> Column:
        """UTF-8 bytes that packed token ids stand for."""
        lines, pattern = self.lines, self.pattern

        @F.arrow_udf("binary")
        def decode(packed: pa.Array) -> pa.Array:
            return pa.array(map(_coder(lines.value, pattern).decode, each(packed)), pa.binary())

        return decode.asNondeterministic()(ids)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The rank file in a folder of public tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (packed) and ``n_tokens``, in place of columns of those names.

    Null and empty texts get no tokens; all other columns and every row stay.
    """
    return docs.withColumn("token_ids", vocabulary.ids(text)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def run_encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", Vocabulary(spark, vocabulary_path()).digests("text").alias("of")).select("doc_id", "of.*")
