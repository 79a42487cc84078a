"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text exactly one last token is valid: the one whose predecessor is the last token
of the shorter prefix and which BPE would leave standing beside it. Storing that token for each prefix makes
encoding linear, and appended or edited text is encoded again only from the first changed byte on.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from txmon.llm.tables import frugal, steps, table, texts_of, with_columns

#: The pattern that cuts a text into pieces, as the rank files' notes give it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens are looked up by their last so many bytes; where none has these, the last token is shorter.
TAIL = 4
SHORT = tuple(range(TAIL - 1, 0, -1))
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(9, 14), *range(28, 33)]] = False
#: Words and pieces that a Python worker remembers at most, and pairs of tokens.
REMEMBERED, PAIRS = 150_000, 250_000
#: Bytes of text whose unknown pieces are encoded together.
STEP = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Encoder:
    """Encodes text by the ranks of its tokens, piece by piece as ``pattern`` cuts it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest, self.width = max(map(len, ranks)), max(self.tokens) + 1
        #: The rank of the token that two touching tokens can merge into.
        self.merges = {ranks[t[:i]] * self.width + ranks[t[i:]]: rank for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        #: The two tokens whose merge makes a token; -1 for single bytes.
        self.left, self.right = [-1] * self.width, [-1] * self.width
        for token, rank in ranks.items():
            if len(token) > 1:
                self.left[rank], self.right[rank] = self._halves(token)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        #: The lengths that tokens with the same last bytes have, longest first.
        tails: dict[bytes, set[int]] = {}
        for token in ranks:
            tails.setdefault(token[-TAIL:], set(SHORT)).add(len(token))
        self.tails = {tail: tuple(sorted(sizes, reverse=True)) for tail, sizes in tails.items()}
        #: Token ids of words seen before, and marks that say by hash which words those are.
        self.words: dict[str, bytes] = {}
        self.seen = bytearray(1 << 22)
        self.pairs: dict[int, bool] = {}

    def _halves(self, token: bytes) -> list[int]:
        parts = [self.ranks[token[i:i + 1]] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.merges.get(a * self.width + b, self.width), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [rank]
        return parts

    def stand_together(self, a: int, b: int) -> bool:
        """Whether BPE leaves tokens ``a`` and ``b`` as they are when their bytes follow each other.

        Undoes the merges at the border from the latest to the earliest. If the two tokens that then touch have a
        merge of their own that comes before the one just undone, BPE would have taken it instead.
        """
        merges, width, left, right, undone = self.merges, self.width, self.left, self.right, self.width
        while True:
            if merges.get(a * width + b, width) < undone:
                return False
            if right[a] >= 0 and (a > b or left[b] < 0):
                undone, a = a, right[a]
            elif left[b] >= 0:
                undone, b = b + 1, left[b]
            else:
                return True

    def last_token(self, piece: bytes, end: int, last: list[int | None]) -> int:
        """The last token of ``piece[:end]``, kept in ``last`` together with those of the prefixes it rests on.

        ``last`` has an entry per prefix, -1 for the empty one and None where nothing is known yet. Entries hold for any
        text that starts with the same bytes, so appended or edited text keeps those before its first new byte.
        """
        get, width, pairs = self.ranks.get, self.width, self.pairs
        for size in self.tails.get(piece[max(0, end - TAIL):end], SHORT):
            start = end - size
            if start < 0:
                continue
            token = get(piece[start:end])
            if token is None:
                continue
            if start:
                before = last[start]
                if before is None:
                    before = self.last_token(piece, start, last)
                pair = before * width + token
                valid = pairs.get(pair)
                if valid is None:
                    valid = pairs[pair] = self.stand_together(before, token)
                if not valid:
                    continue
            last[end] = token
            return token
        raise ValueError("the vocabulary lacks a single byte")

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Token ids of each piece, packed. In sorted order, a piece starts from the prefix it shares with the one before."""
        found, sizes, get, last_token = {}, self.sizes, self.ranks.get, self.last_token
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        before, last = b"", [-1]
        for piece in sorted(pieces):
            raw = piece.encode()
            token = get(raw)
            if token is not None:
                found[piece] = _packed(1, token)
                continue
            end, same = len(raw), 0
            for a, b in zip(raw, before):
                if a != b:
                    break
                same += 1
            last[same + 1:] = [None] * (end - same)
            before = raw
            for stop in range(self.longest, end, self.longest):  # keeps the recursion shallow in long pieces
                if last[stop] is None:
                    last_token(raw, stop, last)
            ids = []
            while end:
                token = last[end]
                if token is None:
                    token = last_token(raw, end, last)
                ids.append(token)
                end -= sizes[token]
            ids.reverse()
            found[piece] = _packed(len(ids), *ids)
        return found

    def token_bytes(self) -> pa.Array:
        """The bytes of every token, by rank; empty for ranks that no token has."""
        return pa.array([self.tokens.get(rank, b"") for rank in range(self.width)], pa.binary())

    def encode_words(self, words: list[str], again: np.ndarray) -> list[bytes]:
        """Token ids of each word as the bytes of 32-bit integers; ``again`` marks those that stand here repeatedly.

        Only words and pieces seen before are remembered, since most of the distinct ones never come back.
        """
        known = self.words
        found = list(map(known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        pieces = [self.pattern.findall(words[i]) for i in new]
        ids = {p: known.get(p) for own in pieces for p in own}
        fresh = self.encode_pieces([p for p, own in ids.items() if own is None])
        ids.update(fresh)
        for i, own in zip(new, pieces):
            found[i] = ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own])
            if len(own) > 1 or again[i]:
                self._remember(words[i], found[i], again[i])
        for piece, own in fresh.items():
            self._remember(piece, own, False)
        return found

    def _remember(self, text: str, ids: bytes, again: bool) -> None:
        mark = hash(text) % len(self.seen)
        if (again or self.seen[mark]) and len(self.words) < REMEMBERED:
            self.words[text] = ids
        self.seen[mark] = 1

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of a binary array without NULLs."""
        data, bounds = texts_of(texts)
        starts = word_starts(data, bounds)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        which = words.indices.to_numpy()
        found = self.encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist(), np.bincount(which, minlength=len(words.dictionary)) > 1)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first, ids = np.cumsum(size) - size, np.frombuffer(b"".join(found), np.int32)
        ends = np.concatenate([[0], np.cumsum(size[which])])
        place = np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], size[which])
        return pa.ListArray.from_arrays(ends[np.searchsorted(starts, bounds)].astype(np.int32), ids[place])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        return self.encode_array(pa.array(map(str.encode, texts), pa.binary())).to_pylist()


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their pieces: their starts, and spaces after visible characters.

    A space after other text always starts a new piece. White space beyond ASCII has the lead byte C2, or E1 to E3 followed
    by 80, 81 or 9A; no cut is made after any character that begins so.
    """
    space = np.flatnonzero(data == 32)
    space = space[space > 0]
    before, second, third = (data[np.maximum(space - k, 0)] for k in (1, 2, 3))
    visible = _VISIBLE[before] & ~((before >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A)))))
    cut = np.zeros(len(data) + 1, bool)
    cut[space[visible]] = cut[bounds[:-1]] = True
    return np.flatnonzero(cut[:-1])


def _packed(n: int, *ids: int) -> bytes:
    return struct.pack(f"{n}i", *ids)


_ENCODERS: dict[str, Encoder] = {}


class Vocabulary:
    """A rank file read once and sent to the workers, each of which builds one encoder from it."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT):
        ranks = read_ranks(rank_file)
        self.key, self.pattern = hashlib.sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest(), pattern
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encoder(self) -> Encoder:
        if self.key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[self.key] = Encoder(self.ranks.value, self.pattern)
        return _ENCODERS[self.key]


def encoded(docs: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text; a NULL or empty text has none.

    No special tokens are used: their strings are ordinary text. A same-named column is replaced; ``keep`` names
    the input columns to return (default: all).
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder, (_, bounds) = vocabulary.encoder(), texts_of(texts)
        parts = []
        for first, last in steps(bounds, STEP):
            gc.disable()  # encoding makes many small lists and no cycles, so looking for garbage only costs time
            try:
                parts.append(encoder.encode_array(texts[first:last]))
            finally:
                gc.enable()
        return [pa.concat_arrays(parts)]

    def forget() -> None:
        vocabulary.encoder().words.clear()
        vocabulary.encoder().pairs.clear()

    return with_columns(docs, "ids array<int>", compute, keep, forget)


def decoded(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``ids`` stand for; NULL ids stand for none."""
    kept = [c for c in tokens.columns if c != "decoded"]
    source = tokens.select(*[F.col(f"`{c}`") for c in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.encoder().token_bytes()
        for batch in batches:
            lists = batch.column(kept.index("ids"))
            _, ends, raw = tokens.take(lists.flatten()).buffers()
            ends = np.frombuffer(ends, np.int32) if len(lists.flatten()) else np.zeros(1, np.int32)
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())])
            texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[first]), raw])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*kept, "decoded"])

    return source.mapInArrow(frugal(run), StructType([*source.schema, StructField("decoded", BinaryType())]))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    vocabulary = Vocabulary(spark, default_ranks())
    tokens = decoded(encoded(table(spark, folder, "documents"), vocabulary, ["doc_id"]), vocabulary)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
