"""Find and remove documents that hold benchmark passages, by searching suffix arrays of the training text.

Each run of documents is a shard with a suffix array over its words. Every suffix of the benchmark's items is looked
up in it by binary search, which gives its verbatim occurrences and their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.rolling import LOWER, Rolling, words
from txmon.llm.tables import stored, steps, table, texts_of, with_columns

#: Bytes that the suffixes searched for in one pass over the documents may take in each task, and those for one word:
#: a key of 13 word numbers, three numbers on its place and a hash.
BLOCK_BYTES, WORD_BYTES = 128 << 20, 72
#: Letters, digits and all bytes of non-ASCII characters make up words.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"
_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, ASCII capitals lowered, and the place of each text's first word (n + 1 of them)."""
    data = LOWER[data]
    start, end, _ = words(data, bounds, IS_WORD)
    return Rolling(data).hashes(start, end), np.searchsorted(start, bounds)


class Suffixes:
    """The items' suffixes that are to be found: windows of ``window`` words, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        texts = pa.array([(t or "").encode() for _, t in items], pa.binary())
        hashes, first = word_hashes(*texts_of(texts))
        order = np.sort(hashes)
        self.words = order[np.r_[True, order[1:] != order[:-1]]] if len(order) else order
        self.window, self.names = window, [name for name, _ in items]
        numbers = np.zeros(len(hashes) + window, ">u4")
        numbers[:len(hashes)] = np.searchsorted(self.words, hashes) + 1
        count = np.diff(first)
        n = np.where(count > 0, np.maximum(1, count - window + 1), 0)
        self.item = np.repeat(np.arange(len(n), dtype=np.int32), n)
        self.place = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)).astype(np.int32)
        self.size = np.minimum(window, count[self.item]).astype(np.int32)
        self.shortest = int(self.size.min()) if len(self.size) else 0
        rows = np.lib.stride_tricks.sliding_window_view(numbers, window)[first[self.item] + self.place]
        self.short = np.flatnonzero(self.size < window)
        beyond = np.arange(window) >= self.size[self.short, None]
        rows[self.short] = np.where(beyond, 0, rows[self.short])
        self.low = as_keys(rows)
        self.high = as_keys(np.where(beyond, 2**32 - 1, rows[self.short]))  # of short items, which any words may follow

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a shard's words where suffixes occur, and which ones. No occurrence crosses a text's end."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.item) or not len(hashes):
            return nothing
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        numbers = np.where(self.words[at] == hashes, at + 1, 0)
        # known words up to the next unknown one or the text's end; a suffix with fewer than needed can't match
        every = np.arange(len(hashes))
        unknown = np.append(np.flatnonzero(numbers == 0), len(hashes))
        ends = first[np.searchsorted(first, every, side="right")]
        room = np.minimum(unknown[np.searchsorted(unknown, every)], ends) - every
        starts = np.flatnonzero(room >= self.shortest)
        if not len(starts):
            return nothing
        span = np.arange(self.window)
        padded = np.concatenate([numbers, np.zeros(self.window, np.int64)])
        keys = as_keys(np.where(span < room[starts, None], padded[starts[:, None] + span], 0))
        order = np.argsort(keys, kind="stable")
        array, keys = starts[order], keys[order]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.low, side="right")
        high[self.short] = np.searchsorted(keys, self.high, side="right")
        which = np.repeat(np.arange(len(low)), high - low)
        within = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        return array[low[which] + within], which


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(rows.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel() if len(rows) else np.zeros(0, f"S{4 * rows.shape[1]}")


def joined(place: np.ndarray, which: np.ndarray, found: Suffixes, text: np.ndarray) -> np.ndarray:
    """Windows that follow each other in both item and text merged into longest matches.

    Rows of item, first word in it, first word in the shard, number of words.
    """
    item, at = found.item[which], found.place[which]
    order = np.lexsort((place, place - at, item, text))
    item, at, place, size, text = item[order], at[order], place[order], found.size[which][order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = ((item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1) | (at[1:] != at[:-1] + 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1 if len(first) else first
    return np.stack([text[first], item[first], at[first], place[first], place[last] + size[last] - place[first]], 1)


def benchmark_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists whose suffixes take about ``limit`` bytes, read one partition at a time; longer ones stand alone."""
    block, held = [], 0
    words_in = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    for item, text, count in benchmark.select(F.col("item_id").cast("string"), "text", words_in).toLocalIterator():
        if count:
            if block and held + count * WORD_BYTES > limit:
                yield block
                block, held = [], 0
            block.append((item, text))
            held += count * WORD_BYTES
    yield block


def matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the longest verbatim matches with items of ``benchmark``.

    A match has at least ``window`` words, or all words of an item that has fewer. Words are lower-cased (ASCII) runs
    of letters, digits and non-ASCII characters; NULL texts have none, and items without words or text match
    nothing. An item without id gives matches with a NULL ``item_id``. Matches are ordered by their place. The benchmark is searched for in blocks of bounded size, each in a
    pass over the documents; nothing is shuffled.
    """
    found, kept = docs, [c for c in (keep or docs.columns) if c not in ("n_words", "matches")]
    for number, block in enumerate(benchmark_blocks(benchmark)):
        if number:
            found = stored(found.withColumnRenamed("matches", "__before"), "matches")
        suffixes = docs.sparkSession.sparkContext.broadcast(Suffixes(block, window))
        names = [*kept, *(["text"] if "text" not in kept else []), *(["__before"] if number else [])]
        found = _search(found, suffixes, names)
        if number:
            found = found.withColumn("matches", F.concat("__before", "matches")).drop("__before")
    return found.select(*[F.col(f"`{c}`") for c in kept], "n_words", "matches")


def _search(docs: DataFrame, suffixes, keep: list[str]) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        (data, bounds), found = texts_of(texts), suffixes.value
        counts, rows = [], []
        for a, b in steps(bounds):
            hashes, first = word_hashes(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            counts.append(np.diff(first))
            place, which = found.find(hashes, first)
            if len(place):
                text = np.searchsorted(first, place, side="right") - 1
                runs = joined(place, which, found, text)
                runs[:, 3] -= first[runs[:, 0]]
                runs[:, 0] += a
                rows.append(runs[np.lexsort((runs[:, 1], runs[:, 3], runs[:, 0]))])
        rows = np.concatenate(rows) if rows else np.zeros((0, 5), np.int64)
        values = pa.StructArray.from_arrays(
            [pa.array([found.names[i] for i in rows[:, 1]], pa.string()), *(pa.array(rows[:, k].astype(np.int32)) for k in (2, 3, 4))],
            fields=list(_MATCH))
        offsets = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, values)]

    return with_columns(docs, f"n_words long, matches {MATCHES}", compute, keep)


def contaminated(found: DataFrame, percent: int = 5) -> DataFrame:
    """Rows of ``matches`` with the number of words in any match, the items found, and the verdict.

    ``n_hit`` counts a word once however many matches cover it. A document is contaminated when at least ``percent``
    per cent of its words, and one at least, are hit. ``items`` are distinct and sorted as text; a missing id is left out.
    """
    covered = F.aggregate(
        "matches", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, m: F.struct((acc["n"] + F.greatest(F.lit(0), m["doc_word"] + m["n_words"] - F.greatest(acc["end"], m["doc_word"]))).alias("n"),
                                F.greatest(acc["end"], m["doc_word"] + m["n_words"]).alias("end")))["n"]
    return (found.withColumn("matches", F.array_sort("matches", lambda a, b: a["doc_word"] - b["doc_word"]))
            .withColumn("n_hit", covered.cast("long"))
            .withColumn("items", F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"])))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    found = matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return contaminated(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
