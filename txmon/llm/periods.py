"""Find and collapse passages in which a text repeats itself periodically, by internal pattern matching.

A stretch of words with period q holds, near its start, an aligned block of about q / 2 words that stands again q words
further on. Blocks have power-of-two lengths, so the ranks of such substrings, found while the suffix array is sorted by
doubling, say which suffixes begin with a block. A wavelet tree over the suffix array then gives the block's occurrences
in the windows after it. Occurrences in a window about as wide as the block form an arithmetic progression, so the first
two and their number give them all; their distances are the candidate periods, and each is extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmon.llm.rolling import words
from txmon.llm.tables import steps, texts_of, with_columns

#: Words in the shortest stretch that counts as periodic; it also holds its period twice.
SHORTEST = 12
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, the place of the first equal one."""
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


class Factors:
    """Suffix array of the word sequences of some texts, and ranks of all their substrings of power-of-two lengths.

    ``ranks[k][i]`` is the place in ``array`` of the first suffix that shares the 2**k words at ``i``, and
    ``counts[k][i]`` the number of such suffixes. A substring that passes its text's end equals no other.
    """

    def __init__(self, word: np.ndarray, text: np.ndarray, ends: np.ndarray):
        n = len(word)
        self.array = np.zeros(n, np.int32)
        self.ranks: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        rank, count, size = np.zeros(n + 1, np.int32), np.ones(n, np.int32), 1
        rank[n] = -1
        open_, keys = np.arange(n), text * (int(word.max(initial=0)) + 1) + word
        end = ends[text]
        while len(open_):
            order = np.argsort(keys, kind="stable")
            own, keys = open_[order], keys[order]
            group, equal = _starts(rank[own]), _starts(keys)
            old, rank, count = rank[own], rank.copy(), count.copy()
            self.array[old + np.arange(len(own)) - group] = own
            rank[own] = old + equal - group
            count[own] = np.bincount(equal, minlength=len(own))[equal]
            self.ranks.append(rank)
            self.counts.append(count)
            open_ = np.sort(own[count[own] > 1])
            after = open_ + size
            keys = rank[open_].astype(np.int64) * (n + 1) + np.where(after < end[open_], rank[np.minimum(after, n)] + 1, 0)
            size *= 2

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from ``i`` and from ``j`` on."""
        begin, n = i, len(self.array)
        for k in reversed(range(len(self.ranks))):
            step = (self.ranks[k][np.minimum(i, n)] == self.ranks[k][np.minimum(j, n)]).astype(np.int64) << k
            i, j = i + step, j + step
        return i - begin

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words before ``i`` and before ``j``, where ``i < j``."""
        begin = i
        for k in reversed(range(len(self.ranks))):
            a, b = i - (1 << k), j - (1 << k)
            step = ((a >= 0) & (self.ranks[k][np.maximum(a, 0)] == self.ranks[k][np.maximum(b, 0)])).astype(np.int64) << k
            i, j = i - step, j - step
        return begin - i


class WaveletTree:
    """Answers, for many ranges of an integer sequence at once, how many values are small and which is the k-th smallest."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one)]).astype(np.int32)))
            values = np.concatenate([values[~one], values[one]])

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Values under ``limit`` among those at ``lo`` to ``hi - 1``."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            one, a, b = (limit >> bit & 1).astype(bool), zeros[lo], zeros[hi]
            found += np.where(one, b - a, 0)
            lo, hi = np.where(one, zeros[-1] + lo - a, a), np.where(one, zeros[-1] + hi - b, b)
        return found

    def smallest(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones among those at ``lo`` to ``hi - 1``."""
        value = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[lo], zeros[hi]
            one = k >= b - a
            k = k - np.where(one, b - a, 0)
            value |= one.astype(np.int64) << bit
            lo, hi = np.where(one, zeros[-1] + lo - a, a), np.where(one, zeros[-1] + hi - b, b)
        return value


def _windows(size: int) -> list[tuple[int, int]]:
    """Distances at which to look for a block of ``size`` words again, in windows of at most ``size + 1`` places.

    Over all sizes they cover every period once. A stretch of q or more words beyond its first period holds an aligned
    block if q >= 2 * size - 1; periods up to 5 have stretches of at least 12 words, which hold one of 4.
    """
    if size < 8:
        return {2: [(6, 6)], 4: [(1, 5), (7, 10), (11, 14)]}.get(size, [])
    return [(2 * size - 1, 3 * size - 2), (3 * size - 1, 4 * size - 2)]


def _candidates(factors: Factors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks and the distances to their next occurrences."""
    n = len(factors.array)
    if len(factors.ranks) < 2:
        return
    often = factors.counts[1][factors.array] > 1
    place = np.concatenate([[0], np.cumsum(often)])
    tree = WaveletTree(factors.array[often], n.bit_length())
    for k in range(1, len(factors.ranks)):
        block = np.arange(0, n, 1 << k)
        block = block[factors.counts[k][block] > 1]
        first = factors.ranks[k][block]
        lo, hi = place[first], place[first + factors.counts[k][block]]
        for near, far in _windows(1 << k):
            before = tree.below(lo, hi, np.minimum(block + near, n))
            count = tree.below(lo, hi, np.minimum(block + far + 1, n)) - before
            some = np.flatnonzero(count)
            own, a, b, before, count = block[some], lo[some], hi[some], before[some], count[some]
            nearest = tree.smallest(a, b, before)
            step = tree.smallest(a, b, before + (count > 1)) - nearest
            each = np.repeat(np.arange(len(own)), count)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            yield own[each], (nearest - own)[each] + step[each] * nth


def periodic_runs(word: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every maximal periodic stretch, by start and then period.

    ``word`` numbers the words of some texts one after another, ``text`` says whose each is, and ``ends`` where texts end.
    """
    factors, found = Factors(word, text, ends), [np.zeros((0, 3), np.int64)]
    for block, period in _candidates(factors):
        start = block - factors.common_before(block, block + period)
        end = block + period + factors.common_after(block, block + period)
        long = end - start >= np.maximum(SHORTEST, 2 * period)
        found.append(np.unique(np.stack([start[long], end[long], period[long]], 1), axis=0))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    least = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapsed(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of the given words joined by single spaces; the words of text t begin at ``first[t]``."""
    size = end - start + 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    raw = np.append(data, np.uint8(32))[np.minimum(np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size), len(data))]
    raw[offsets[1:] - 1] = 32
    last = np.zeros(len(raw), bool)
    full = first[1:] > first[:-1]
    last[offsets[first[1:][full]] - 1] = True  # no space after a text's last word
    bounds = offsets[first] - np.concatenate([[0], np.cumsum(full)])
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(raw[~last])]).cast(pa.string())


def _step(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    start, end, text = words(data, bounds, _IS_WORD)
    n, offsets = np.diff(np.searchsorted(text, np.arange(len(bounds)))), np.concatenate([[0], np.cumsum(end - start)])
    values = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[_IS_WORD[data]])])
    first = np.concatenate([[0], np.cumsum(n)])
    begin, stop, period = periodic_runs(values.dictionary_encode().indices.to_numpy().astype(np.int64), text, first[1:])
    owner = text[begin]
    fields = [pa.array(x) for x in (begin - first[owner], stop - begin, period)]
    runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32),
                                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    depth = np.cumsum(np.bincount(begin + period, minlength=len(start) + 1) - np.bincount(stop, minlength=len(start) + 1))[:-1]
    kept = depth == 0
    return [pa.array(n), runs, _collapsed(data, start[kept], end[kept], np.concatenate([[0], np.cumsum(kept)])[first])]


def with_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` in place of same-named columns.

    Words are separated by ASCII white space. A run is a stretch of at least 12 words that holds its smallest period
    twice or more and that no neighbouring word continues; ``runs`` has the start (a word's number from 0), length and
    period of each. ``collapsed`` is the text without the words that stand in a run after its first period, joined by
    single spaces. NULL and empty texts have no words. Rows are judged one by one, so repeated rows get equal results.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        data, bounds = texts_of(texts)
        parts = [_step(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in steps(bounds)]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    return with_columns(docs, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
                        compute, keep)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: the earliest, then the shortest period) and two digests."""
    rows = with_runs(docs, ["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return rows.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
