"""Near-duplicate documents by MinHash: hash minima, banding, verification and connected components.

Documents with equal shingle sets are first reduced to one. Banding puts similar documents into common buckets; within
each bucket, links are found on signatures and confirmed on the full shingle sets. A bucket yields a spanning forest of
its links, not all pairs, which leaves the components as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.rolling import LOWER, Rolling, mixed, words
from txmon.llm.tables import frugal, steps, stored, table, texts_of, with_columns

SHINGLE = 5
#: 25 bands of 5 minima: documents of similarity 0.85 share no band once in two million cases, of 0.8 once in 20,000.
BANDS, ROWS = 25, 5
#: A signature this much below the threshold rules a pair out; that is five deviations of its estimate.
SLACK = 0.17
#: Members of a bucket that one task compares with each other, or with as many others.
BLOCK = 1024
_RANDOM = np.random.default_rng(977)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_TEXTS = 4096


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (52-bit hashes, sorted) of up to 4,096 texts, and where each text's begin (n + 1)."""
    data = LOWER[data]
    start, end, _ = words(data, bounds, _IS_WORD)
    hashes, first = Rolling(data).hashes(start, end), np.searchsorted(start, bounds)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(hashes)) - first[text]
    shingles = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    for k in range(SHINGLE):  # a text of fewer words is one shingle of them all
        own = place + k < count[text]
        shingles = mixed(shingles + np.where(own, padded[k:k + len(hashes)], np.uint64(0)) + np.uint64(k))
    keep = (place == 0) | (place + SHINGLE <= count[text])
    keys = np.sort((text[keep].astype(np.uint64) << np.uint64(52)) | (shingles[keep] >> np.uint64(12)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys & np.uint64(2**52 - 1), np.searchsorted(keys >> np.uint64(52), np.arange(len(count) + 1).astype(np.uint64))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each text's shingles; zeros for a text without any."""
    full = np.flatnonzero(np.diff(first))
    result = np.zeros((len(first) - 1, BANDS * ROWS), np.uint32)
    if len(full):
        short = shingles.astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            result[full, k] = np.minimum.reduceat(short * factor + shift, first[full])
    return result


def _texts(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = texts_of(column)
    for a, b in steps(bounds, limit):
        for c in range(a, b, _TEXTS):
            d = min(b, c + _TEXTS)
            yield c, d, *shingle_sets(data[bounds[c]:bounds[d]], bounds[c:d + 1] - bounds[c])


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, ``a`` and ``b`` (together a fingerprint of the shingle set) and a key per band."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for _, _, shingles, first in _texts(texts):
            count = np.diff(first)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(k)))]) for k in (1, 2)]
            minima = signatures(shingles, first).astype(np.uint64).reshape(len(count), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2])
            for k in range(ROWS):
                keys = mixed(keys * np.uint64(31) + minima[:, :, k])
            parts.append((count, *(s[first[1:]] - s[first[:-1]] for s in sums), keys))
        count, a, b, keys = (np.concatenate(x) for x in zip(*parts))
        offsets = np.arange(len(count) + 1, dtype=np.int32) * BANDS
        return [pa.array(count), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())]

    return with_columns(docs, "n_shingles long, a long, b long, bands array<long>", compute, ["doc_id"])


def forest(ids: list[int], sets: list[np.ndarray], marks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among these documents by similarities of ``percent`` or more."""
    least = (percent / 100 - SLACK) * marks.shape[1]
    left, found = np.arange(len(ids)), []
    sizes = np.array(list(map(len, sets)))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            likely = np.flatnonzero((marks[left] == marks[x]).sum(1) >= least)
            if not len(likely):
                continue
            others = left[likely]
            every = np.concatenate([sets[o] for o in others])
            at = np.minimum(np.searchsorted(sets[x], every), len(sets[x]) - 1)
            common = np.add.reduceat((sets[x][at] == every).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            linked = 100 * common >= percent * (sizes[x] + sizes[others] - common)
            found += [(ids[x], ids[o]) for o in others[linked]]
            queue += others[linked].tolist()
            left = np.delete(left, likely[linked])
    return found


def linked_components(docs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """node and component of every document with a link, among documents of different shingle sets.

    A bucket of many members is split into blocks, each compared in a task of its own together with the bucket's first
    member. That joins a group of near copies across blocks. Only members that are still apart from most of their bucket
    are then compared with its other blocks, so no link is missed and work doesn't grow with the square of the group.
    """
    keys = sketched.select("doc_id", F.explode("bands").alias("key"))
    buckets = stored(keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.min("doc_id").alias("lead"))
                     .where("n > 1").groupBy("n", "members", "lead").agg(F.min("key").alias("key")), "buckets")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.when(F.col("doc_id") == F.col("lead"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(_block(blocks)))
    found = stored(links(docs, keys.join(buckets, "key").select("doc_id", "key", F.explode(own).alias("part")), percent), "links")
    groups, large = components(found), buckets.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return groups
    rest = links(docs, _apart(keys.join(large, "key"), groups), percent)
    for end in ("u", "v"):  # links between groups, as all others are known
        rest = (rest.join(groups.select(F.col("node").alias(end), "component"), end, "left")
                .withColumn(end, F.coalesce("component", end)).drop("component"))
    rest = stored(rest.where("u <> v").select("u", "v").distinct(), "links")
    return groups if rest.isEmpty() else components(found.unionByName(rest))


def _block(blocks: Column) -> Column:
    """A block from 0 to ``blocks`` - 1 for a member of a bucket, another one in each bucket."""
    return F.pmod(F.xxhash64("doc_id", "key"), blocks)


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Tasks (doc_id, key, part) that compare all members of each bucket outside its largest group with every other member."""
    members = (members.select("doc_id", "key").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", "key", F.coalesce("component", "doc_id").alias("component")))
    sizes = (members.groupBy("key", "component").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")).where("n > most.n"))
    most, every = F.ceil(F.col("most.n") / BLOCK), F.ceil(F.col("most.n") / BLOCK) + F.ceil((F.col("n") - F.col("most.n")) / BLOCK)
    own = F.when(F.col("component") == F.col("most.component"), _block(most)).otherwise(most + _block(every - most))
    others = F.filter(F.sequence(F.lit(0).cast("long"), every - 1), lambda x: (x != own) & ((x >= most) | (own >= most)))
    part = F.explode(F.transform(others, lambda x: F.least(x, own) * every + F.greatest(x, own)))
    return members.join(sizes, "key").select("doc_id", "key", part.alias("part"))


def links(docs: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (u, v) that connect what is similar among the documents of each task (doc_id, key, part)."""
    asked = tasks.groupBy("doc_id").agg(F.collect_list(F.struct("key", "part")).alias("tasks"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
            key, part = lists.flatten().flatten()
            for a, b, shingles, first in _texts(batch.column(1), 1 << 18):
                minima = signatures(shingles, first)
                row = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
                raw = pa.array([shingles[i:j].tobytes() for i, j in zip(first, first[1:])], pa.binary())
                marks = pa.array([m.tobytes() for m in minima], pa.binary())
                for c in range(0, len(row), 2048):
                    take, n = pa.array(row[c:c + 2048]), len(row[c:c + 2048])
                    yield pa.RecordBatch.from_arrays(
                        [key.slice(ends[a] + c, n), part.slice(ends[a] + c, n), batch.column(0).slice(a, b - a).take(take),
                         raw.take(take), marks.take(take)], names=["key", "part", "doc_id", "shingles", "minima"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets, marks, found = None, [], [], [], []
        for batch in batches:
            for key, part, doc, raw, minima in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, part) != task:
                    found += forest(ids, sets, np.array(marks), percent) if len(ids) > 1 else []
                    task, ids, sets, marks = (key, part), [], [], []
                ids.append(doc)
                sets.append(np.frombuffer(raw, np.uint64))
                marks.append(np.frombuffer(minima, np.uint32))
            yield _pairs(found)
            found = []
        yield _pairs(forest(ids, sets, np.array(marks), percent) if len(ids) > 1 else [])

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return (texts.join(asked, "doc_id").select("doc_id", "text", "tasks")
            .mapInArrow(frugal(dealt), "key long, part long, doc_id long, shingles binary, minima binary")
            .repartition("key", "part").sortWithinPartitions("key", "part", "doc_id")
            .mapInArrow(frugal(linked), "u long, v long").distinct())


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs.max(1)), pa.array(pairs.min(1))], names=["u", "v"])


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node with a link, by alternating large-star and small-star.

    ``edges`` has u and v. Each round is written to the shared folder, and rounds end when one changes nothing.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Texts are compared as sets of 5-word shingles, ASCII capitals lowered; a text of fewer words is one shingle, and a
    NULL or wordless text has none and is linked with nothing. ``component_id`` is the smallest doc_id that links
    reach, and the row with that id is kept. Rows that share an id are one document. A row without an id is in no
    component and kept.
    """
    sketched = stored(sketches(docs), "sketches")
    equal = ["n_shingles", "a", "b"]
    first = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*equal)
             .agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")))
    single = first.select(F.col("first").alias("doc_id"), "bands")
    found = linked_components(docs, single, percent)
    classes = (first.select(*equal, "first").join(found.withColumnRenamed("node", "first"), "first", "left")
               .select(*equal, F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (sketched.select("doc_id", *equal).join(classes, equal, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                    (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept")))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"), 85)
