"""Remove byte strings that repeat earlier text, with suffix arrays built by prefix-free parsing.

A rolling hash triggers phrase borders: each string of ``LENGTH`` bytes belongs to the position inside it whose
k-gram hashes lowest, so equal strings fall into phrases with equal triggers wherever they stand. The parse (all
phrase occurrences) is sorted by trigger, phrase and place: a phrase that occurred before repeats as a whole. Only the
dictionary, the distinct phrases that share a trigger with others, needs a suffix array of its own, which finds the
strings that different phrases have in common. Where too many phrases share a trigger for one array, as after a common
header, their strings are sorted across tasks by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from txmon.llm.rolling import Rolling, mixed
from txmon.llm.tables import frugal, steps, stored, table, texts_of

#: Bytes of the strings looked for, and of the k-grams whose hashes trigger phrases.
LENGTH, GRAM = 100, 24
#: A text is parsed in pieces of so many string starts, and a suffix array covers about so many.
PIECE, SUFFIXES = 1 << 20, 100_000
#: Bytes of dictionary phrases that are compared together; a trigger whose phrases have more is a large one.
HELD = 2 << 20
_PLACE = (1 << 24) - 1


def phrases(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrases of some texts: trigger hash, phrase hash, text, first string start in it, and number of starts.

    A phrase is a run of starts whose strings have the same trigger, with the bytes of all these strings.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    rolling = Rolling(data)
    grams = rolling.grams(GRAM)
    low = (grams & ~np.uint64(_PLACE)) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, LENGTH - GRAM + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[:n], low[width - span:width - span + n])
    trigger = (low & np.uint64(_PLACE)).astype(np.int64)
    last = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])  # the first start that doesn't fit, by text
    new = np.ones(n, bool)
    new[1:] = trigger[1:] != trigger[:-1]
    cuts = np.concatenate([bounds[:-1], last])
    new[cuts[cuts < n]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(bounds, first, side="right") - 1
    fits = first < last[text]
    end = np.append(first[1:], n)[fits]
    first, text = first[fits], text[fits]
    offset = trigger[first] - first
    whole = rolling.hashes(first, end + LENGTH - 1) + offset.astype(np.uint64)
    return grams[trigger[first]].view(np.int64), whole.view(np.int64), text, first - bounds[text], end - first


def _pieces(bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of texts to parse together: first text, text after the last, and for a part of a long text its range."""
    for a, b in steps(bounds, PIECE):
        if b == a + 1 and bounds[b] - bounds[a] > PIECE:
            for at in range(0, int(bounds[b] - bounds[a]), PIECE):
                yield a, b, int(bounds[a]) + at, int(min(bounds[b], bounds[a] + at + PIECE + LENGTH - 1))
        else:
            yield a, b, int(bounds[a]), int(bounds[b])


def occurrences(held: list[np.ndarray], new: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which of some ``new`` phrases (phrase, doc, first, mark) stand at an earlier place too, here or among ``held`` ones.

    Also gives the first places of the phrases that came more than once, to be held for the texts that follow.
    """
    every = [np.concatenate(x) for x in zip(held, new)]
    order = np.argsort(every[0], kind="stable")
    equal = np.zeros(len(order) + 1, bool)
    equal[1:-1] = every[0][order[1:]] == every[0][order[:-1]]
    order = order[equal[1:] | equal[:-1]]
    order = order[np.lexsort([x[order] for x in every[::-1]])]
    leads = np.ones(len(order), bool)
    leads[1:] = every[0][order[1:]] != every[0][order[:-1]]
    lead = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    known = np.zeros(len(every[0]), bool)
    known[order] = np.any([x[order] != x[lead] for x in every[1:]], 0)  # a repeated row isn't earlier than itself
    return known[len(held[0]):], [x[order[leads]] for x in every]


def parse(docs: DataFrame) -> DataFrame:
    """The phrases of ``docs`` (doc, mark, text). Of equal texts in one batch only the first document's are given.

    Phrases that the same task has seen at an earlier place are ``known`` to repeat. Neighbouring ones come as one row,
    which has a trigger of its own, so that a frequent phrase doesn't bring all its places into one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            order = batch.column(0).to_numpy().argsort(kind="stable")
            seen, own = set(), []
            for i in order.tolist():
                text = batch.column(2)[i]
                if len(text.as_buffer()) >= LENGTH and (key := (len(text.as_buffer()), hash(text.as_buffer().to_pybytes()))) not in seen:
                    seen.add(key)
                    own.append(i)
            batch = batch.take(pa.array(sorted(own), pa.int64()))
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, bounds = texts_of(batch.column(2))
            for a, b, start, end in _pieces(bounds):
                inner = np.clip(bounds[a:b + 1], start, end) - start
                trigger, whole, text, first, size = phrases(data[start:end], inner)
                if not len(first):
                    continue
                first = first + (start - bounds[a] if b == a + 1 else 0)
                doc, mark = ids[a + text], marks[a + text]
                known, held = occurrences(held, [whole, doc, first, mark])
                joins = np.zeros(len(first), bool)
                joins[1:] = known[1:] & known[:-1] & (text[1:] == text[:-1]) & (first[1:] == first[:-1] + size[:-1])
                heads = np.flatnonzero(~joins)
                size = np.add.reduceat(size, heads)
                known, doc, mark, first = (x[heads] for x in (known, doc, mark, first))
                alone = mixed(mixed((doc ^ mark).view(np.uint64)) + first.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (np.where(known, alone, trigger[heads]), whole[heads], doc, mark,
                                           first.astype(np.int32), size.astype(np.int32), known)],
                    names=["trigger", "phrase", "doc", "mark", "first", "size", "known"])

    return docs.mapInArrow(frugal(run), "trigger long, phrase long, doc long, mark long, first int, size int, known boolean")


def cut_out(docs: DataFrame, open_phrases: DataFrame) -> DataFrame:
    """The bytes of the given phrases (doc, mark, parts: trigger, first, size, large).

    Phrases of large triggers come as one row per string, without bytes and with a 128-bit hash in ``trigger`` and ``low``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = texts_of(batch.column(2))
            parts = batch.column(3)
            every = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
            *numbers, large = (x.to_numpy(zero_copy_only=False) for x in parts.flatten().flatten())
            for strings, limit in ((False, 20_000), (True, 5_000)):
                chosen = np.flatnonzero(large == strings)
                for a in range(0, len(chosen), limit):
                    own = chosen[a:a + limit]
                    row, (trigger, first, size) = every[own], (x[own] for x in numbers)
                    n = size.astype(np.int64) + LENGTH - 1
                    offsets = np.concatenate([[0], np.cumsum(n)])
                    raw = data[np.arange(offsets[-1]) + np.repeat(bounds[row] + first - offsets[:-1], n)]
                    if strings:
                        phrase, within = starts_in(size)
                        at = offsets[phrase] + within
                        trigger, low = (Rolling(x).hashes(at, at + LENGTH).view(np.int64) for x in (raw, raw ^ np.uint8(128)))
                        row, first, held = row[phrase], (first[phrase] + within).astype(np.int32), pa.nulls(len(at), pa.binary())
                    else:
                        low = np.zeros(len(own), np.int64)
                        held = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(trigger), pa.array(low), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                         pa.array(first), held], names=["trigger", "low", "doc", "mark", "first", "bytes"])

    return (docs.join(open_phrases, ["doc", "mark"]).select("doc", "mark", "text", "parts")
            .mapInArrow(frugal(run), "trigger long, low long, doc long, mark long, first int, bytes binary"))


def starts_in(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For phrases with ``size`` string starts each, the phrase of every start and its place in it."""
    phrase = np.repeat(np.arange(len(size)), size)
    return phrase, np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size)


def later_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of string starts in corpus order, those whose string stands at an earlier start too, by a suffix array."""
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    slices = max(1, -(-len(starts) // SUFFIXES))
    part = Rolling(data).hashes(starts, starts + LENGTH) % np.uint64(slices)  # equal strings share a slice
    found = [starts[:0]]
    for k in range(slices):
        own = np.flatnonzero(part == k)
        suffixes = np.ascontiguousarray(strings[starts[own]]).view(f"S{LENGTH}").ravel()
        array = np.argsort(suffixes, kind="stable")
        found.append(own[array[1:][suffixes[array[1:]] == suffixes[array[:-1]]]])
    return np.concatenate(found)


def shared_strings(dictionary: DataFrame) -> DataFrame:
    """Runs of string starts in dictionary phrases whose strings also stand in an earlier one."""
    names = ["doc", "mark", "first", "size"]

    def emit(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        data, bounds = texts_of(rows.column("bytes"))
        row, within = starts_in(np.diff(bounds) - LENGTH + 1)
        later = np.sort(later_suffixes(data, bounds[row] + within))
        new = np.ones(len(later), bool)
        new[1:] = (later[1:] != later[:-1] + 1) | (row[later[1:]] != row[later[:-1]])
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(later)))
        first = later[begin]
        where = pa.array(row[first])
        return pa.RecordBatch.from_arrays(
            [rows.column("doc").take(where), rows.column("mark").take(where),
             pa.array((rows.column("first").to_numpy()[row[first]] + within[first]).astype(np.int32)),
             pa.array(count.astype(np.int32))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, before = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            # a row with the key of the row before it, and one with its place too, which is a repeated document's
            columns = [c.to_numpy() for c in batch.columns[:-1]]
            equal = np.array([np.append(before is not None and c[0] == before[i], c[1:] == c[:-1]) for i, c in enumerate(columns)])
            again, copy, before = equal[:2].all(0), equal.all(0), [c[-1] for c in columns]
            string = batch.column("bytes").is_null().to_numpy(zero_copy_only=False)
            if (later := string & again & ~copy).any():
                own = batch.filter(pa.array(later))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in names[:3]), pa.array(np.ones(len(own), np.int32))], names=names)
            if (string | copy).any():
                batch = batch.filter(pa.array(~(string | copy)))
            trigger, sizes = batch.column("trigger").to_numpy(), np.diff(texts_of(batch.column("bytes"))[1])
            borders = np.flatnonzero(trigger[1:] != trigger[:-1]) + 1
            if held and len(trigger) and held[-1].column("trigger")[-1].as_py() != trigger[0]:
                borders = np.append(0, borders)
            done, total = 0, np.concatenate([[0], np.cumsum(sizes)])
            for border in borders.tolist():
                if count + total[border] - total[done] >= HELD:
                    yield emit([*held, batch.slice(done, border - done)])
                    held, count, done = [], 0, border
            if done < len(trigger):
                held.append(batch.slice(done))
                count += int(total[-1] - total[done])
        if held:
            yield emit(held)

    return (dictionary.repartition("trigger").sortWithinPartitions("trigger", "low", "doc", "first", "mark")
            .mapInArrow(frugal(run), "doc long, mark long, first int, size int"))


def without_repeats(docs: DataFrame, keep: list[str] | None = None, text: bool = True) -> DataFrame:
    """``docs`` without the bytes covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier start in the same text; NULL ids come last. Strings are judged on
    the input and don't cross documents; overlaps count. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes), in place of same-named columns; with ``text``, ``text`` is replaced by
    the remaining bytes too, less any character that was cut. Rows equal in id and text are judged alike and don't
    count as earlier than each other. NULL texts are empty.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    source = docs.select(doc.alias("doc"), F.xxhash64(raw).alias("mark"), raw.alias("text"))
    place = F.struct("doc", "first", "mark")
    trigger = Window.partitionBy("trigger")
    held = F.when(F.col("again"), 0).otherwise(F.col("size") + LENGTH - 1)
    judged = (parse(source).repartition("trigger")
              .withColumn("again", F.col("known") | (F.min(place).over(Window.partitionBy("trigger", "phrase")) != place))
              .withColumn("mixed", F.min("phrase").over(trigger) != F.max("phrase").over(trigger))
              .withColumn("large", F.sum(held).over(trigger) > HELD)
              .where("mixed or again"))
    judged = stored(judged.select("trigger", "doc", "mark", "first", "size", "again", "large"), "phrases")
    open_phrases = (judged.where("not again").groupBy("doc", "mark")
                    .agg(F.collect_set(F.struct("trigger", "first", "size", "large")).alias("parts")))
    shared = shared_strings(cut_out(source, open_phrases))
    copies = _copies(source)
    removed = (judged.where("again").select("doc", "mark", "first", "size").unionByName(shared).unionByName(copies)
               .groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "size")).alias("__runs")))
    kept = [c for c in (keep or docs.columns) if c not in ("n_bytes", "n_removed", "n_spans", "kept", "text")]
    return _removed(docs.select(*[F.col(f"`{c}`") for c in kept], doc.alias("doc"), F.xxhash64(raw).alias("mark"), raw.alias("__text"))
                    .join(removed, ["doc", "mark"], "left"), kept, text)


def _copies(source: DataFrame) -> DataFrame:
    """Documents whose whole text is that of an earlier one."""
    size = F.octet_length("text")
    rows = source.where(size >= LENGTH).select("doc", "mark", size.alias("n"), F.xxhash64("text").alias("digest"))
    first = rows.groupBy("digest", "n").agg(F.min("doc").alias("__first"), F.count("*").alias("__copies")).where("__copies > 1")
    return (rows.join(first, ["digest", "n"]).where("doc > __first")
            .select("doc", "mark", F.lit(0).alias("first"), (F.col("n") - LENGTH + 1).cast("int").alias("size")))


def _removed(rows: DataFrame, kept: list[str], text: bool) -> DataFrame:
    """Take the runs of string starts in ``__runs`` out of ``__text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _cut(batch, len(kept), text):
                yield pa.RecordBatch.from_arrays(part, names=names)

    source = rows.select(*[F.col(f"`{c}`") for c in kept], "__text", F.col("__runs.first").alias("__first"),
                         F.col("__runs.size").alias("__size"))
    schema = rows.select(*[F.col(f"`{c}`") for c in kept]).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary"),
                       *([("text", "string")] if text else [])):
        schema = schema.add(name, kind)
    names = schema.names
    return source.mapInArrow(frugal(run), schema)


def _cut(batch: pa.RecordBatch, n: int, text: bool) -> Iterator[list[pa.Array]]:
    every, limits = texts_of(batch.column(n))
    for a, b in steps(limits):
        own = batch.slice(a, b - a)
        data, bounds = every[limits[a]:limits[b]], limits[a:b + 1] - limits[a]
        firsts, sizes = own.column(n + 1), own.column(n + 2)
        counts = np.array([len(x) if x.is_valid else 0 for x in firsts], np.int64)
        begin = np.repeat(bounds[:-1], counts) + firsts.flatten().to_numpy()
        depth = (np.bincount(begin, minlength=len(data) + 1)
                 - np.bincount(begin + sizes.flatten().to_numpy() + LENGTH - 1, minlength=len(data) + 1))
        covered = np.cumsum(depth)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(covered)])
        spans = covered.copy()
        spans[1:] &= ~covered[:-1]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        spans[heads] = covered[heads]
        spans = np.concatenate([[0], np.cumsum(spans)])
        removed = total[bounds[1:]] - total[bounds[:-1]]
        offsets = (bounds - total[bounds]).astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(offsets), pa.py_buffer(data[~covered])])
        texts = [pa.array((x.as_py().decode(errors="ignore") for x in left), pa.string())] if text else []
        yield [*own.columns[:n], pa.array(np.diff(bounds)), pa.array(removed),
               pa.array(spans[bounds[1:]] - spans[bounds[:-1]]), left, *texts]


def strip_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that stand earlier are taken out."""
    return without_repeats(table(spark, folder, "documents"), ["doc_id"], text=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
