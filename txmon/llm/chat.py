r"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its text is
trainable. A turn is written as ``### Role: text </turn>`` and a line end; a backslash goes before each ``###``,
``</turn>`` and backslash inside roles and texts, so any text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "### ", ": ", " </turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*) </turn>\n", re.S)

EXAMPLE = "conv_id long, target int, text string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def examples(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per turn of ``role``: its conversation up to and with it, and where its trainable text lies.

    ``turns`` has conv_id, turn, role and text. ``target`` is the turn's place in its conversation, from 0, and
    ``loss_start`` and ``loss_end`` bound its escaped text in ``text`` (code points). Turns after the last reply, or of
    a conversation without one, follow in a row whose target is NULL and whose span is empty, so that no turn is
    lost. NULL roles and texts count as empty; turns with equal numbers are ordered by role and text, NULL numbers
    come first, and rows with a NULL conv_id form one conversation. Rows of a conversation come in order, within
    one partition. A task holds only the prefix of the conversation that it is writing.
    """
    source = (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
              .select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, prefix, done, place, out, held = (), "", 0, 0, [], 0

        def rest() -> list[tuple]:
            return [(conversation, None, prefix, len(prefix), len(prefix))] if done < len(prefix) else []

        for batch in batches:
            for conv, who, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != conversation:
                    out += rest()
                    conversation, prefix, done, place = conv, "", 0, 0
                prefix += f"{OPEN}{escape(who)}{MIDDLE}"
                start = len(prefix)
                prefix += escape(text) + CLOSE
                if who == role:
                    done = len(prefix)
                    out.append((conv, place, prefix, start, done - len(CLOSE)))
                    held += done
                place += 1
                if held > 1 << 22:
                    yield _batch(out)
                    out, held = [], 0
        yield _batch(out + rest())

    return source.mapInArrow(run, EXAMPLE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("conv_id", pa.int64()), ("target", pa.int32()), ("text", pa.string()), ("loss_start", pa.int32()),
             ("loss_end", pa.int32())]
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], names=[n for n, _ in kinds])


def read_back(rows: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, as read from their text: turns, and text under the loss mask.

    Takes the rows in the order in which ``examples`` gives them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, loss, chars = None, hashlib.sha256(), 0

        def summary() -> list[tuple]:
            if last is None:
                return []
            turns, digest = read_turns(last[1]), hashlib.sha256()
            for role, text in turns:
                digest.update(f"{role}\n{text}\n".encode())
            return [(last[0], len(turns), digest.hexdigest(), chars, loss.hexdigest(), len(last[1]))]

        for batch in batches:
            found = []
            for conv, text, start, end in zip(*(batch.column(n).to_pylist()
                                                for n in ("conv_id", "text", "loss_start", "loss_end"))):
                if last is not None and conv != last[0]:
                    found += summary()
                    loss, chars = hashlib.sha256(), 0
                target = unescape(text[start:end])
                loss.update(target.encode())
                chars += len(target)
                last = conv, text
            yield _summaries(found)
        yield _summaries(summary())

    return rows.mapInArrow(run, SUMMARY)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _summaries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[f.split()[0] for f in SUMMARY.split(", ")])
