"""Pack tokenised documents into fixed windows that hold a given mixture of sources.

Each large source is a queue of tokens; small ones share a queue, in which their
documents take turns by how much of its source comes before each. Windows are
filled by deficit round-robin: every turn adds a queue's share of the window to
its credit, whole tokens are taken, and the fraction left is carried into the
next window. The credit after any number of windows follows from the shares
alone, so each task works out by itself which windows its documents fall into:
deficits carry across partitions without a sequential pass over the corpus.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches
from rosterkit.session import materialize

WINDOW_TOKENS = 2048
END_OF_TEXT = 1
#: A queue holds at least this share of all tokens, so there are 100 at most.
LEAST_SHARE = 0.01
#: The lowest multiple at which a source can be drawn.
LEAST_RATE = 1e-3
SHARE_PARTS = 1 << 16
PARTS_IN_BLOCK = 4096
#: Documents of small sources are put in order in blocks of about so many tokens.
MIXED_TOKENS = 1 << 22

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ids of a byte-level BPE vocabulary in JSON form.

    Such files write printable bytes as themselves and the others, in order, as
    the characters from U+0100 on."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(as_byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}


def read_added_tokens(path: str) -> dict[str, int]:
    """The strings that the vocabulary file declares as tokens of their own."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file).get("added_tokens", [])
    if any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in added}


class Phase(NamedTuple):
    """A run of windows filled in the same proportions."""

    window: int  # the first one
    starts: list[int]  # tokens taken from each queue before
    upto: list[int]  # cumulative shares of the queues, from 0
    parts: int  # what upto ends with


def _taken(phase: Phase, queue: int, windows, size: int):
    """Tokens that the queues before ``queue`` give in the phase's first ``windows``."""
    return windows * size * phase.upto[queue] // phase.parts


def schedule(totals: list[int], weights: list[float], size: int = WINDOW_TOKENS) -> list[Phase]:
    """Phases that empty all queues. Proportions hold until a queue runs dry;
    then the others fill its place in proportion to their weights."""
    left, phases, window = list(totals), [], 0
    while sum(left):
        whole = sum(w for w, n in zip(weights, left, strict=True) if n)
        shares = [max(SHARE_PARTS >> 10, round(SHARE_PARTS / 2 * w / whole)) if n else 0 for w, n in zip(weights, left, strict=True)]
        parts = sum(shares)
        windows = min((n - 1) * parts // (size * s) for n, s in zip(left, shares, strict=True) if s)
        if windows < 1:
            room = min(size, sum(left))
            shares = [min(n, room * s // parts) for n, s in zip(left, shares, strict=True)]
            for q in sorted(range(len(left)), key=lambda q: left[q]):
                shares[q] += min(left[q] - shares[q], room - sum(shares))
            windows, parts = 1, size
        phase = Phase(window, [t - n for t, n in zip(totals, left, strict=True)], [sum(shares[:q]) for q in range(len(left) + 1)], parts)
        phases.append(phase)
        left = [n - _taken(phase, q + 1, windows, size) + _taken(phase, q, windows, size) for q, n in enumerate(left)]
        window += windows
    return phases


def place(phases: list[Phase], queue: int, start: int, end: int, size: int = WINDOW_TOKENS) -> list[np.ndarray]:
    """Where the tokens ``start`` up to ``end`` of a queue lie: arrays of
    window, offset in the window, and token number of each piece."""
    found = []
    for k, phase in enumerate(phases):
        share = phase.upto[queue + 1] - phase.upto[queue]
        stop = phases[k + 1].starts[queue] if k + 1 < len(phases) else end
        a, b = max(start, phase.starts[queue]), min(end, stop)
        if a >= b or not share:
            continue
        a, b = a - phase.starts[queue], b - phase.starts[queue]
        first, last = (int(x) * phase.parts // (size * share) for x in (a, b))
        windows = np.arange(max(0, first - 2), last + 4)
        before = _taken(phase, queue, windows, size)
        own = _taken(phase, queue + 1, windows, size) - before
        cut = np.clip(own, a, b)
        held = np.flatnonzero(cut[1:] > cut[:-1])
        found.append(np.stack([
            phase.window + windows[held],
            before[held + 1] - before[held] + cut[held] - own[held],
            phase.starts[queue] + cut[held],
        ]))
    return np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)


#: White space that the encoder's pattern can't take at once.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")


def encode_whole(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, however much white space stands in a row.

    All of a run but its last character is one piece, as the last may belong to the
    word after it; a run at the end is one piece as a whole."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def _tokenize(shared, added: dict[str, int], end: int):
    # Of several that start at one place the longest counts.
    marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        narrow = "<u2" if max([end, *shared.value.values(), *added.values()]) < 1 << 16 else "<u4"

        def encode(text: str) -> list[int]:
            parts = marks.split(text) if marks else [text]
            return [i for k, part in enumerate(parts) for i in ([added[part]] if k % 2 else encode_whole(encoding, part))]

        part = TaskContext.get().partitionId()
        counts = Counter()
        for batch in in_small_batches(batches):
            ids = [
                np.array([*encode(text or ""), end], dtype="<u4")
                for text in batch.column(2).to_pylist()
            ]
            before = []
            for source, x in zip(batch.column(1).to_pylist(), ids, strict=True):
                before.append(counts[source])
                counts[source] += len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([part] * len(ids), pa.int64()), batch.column(1),
                    pa.array(before, pa.int64()), pa.array(map(len, ids), pa.int64()),
                    pa.array([x.astype(narrow).tobytes() for x in ids], pa.binary()),
                ],
                ["doc_id", "part", "source", "before", "doc_tokens", "ids"],
            )

    return run


def _tail_lengths(tokens: int) -> list[int]:
    """The powers of two that a last, unfilled window is made of."""
    return [1 << k for k in reversed(range(tokens.bit_length())) if tokens >> k & 1]


def _pieces(phases: list[Phase], total: int, size: int):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = total // size
    tail = np.cumsum([0, *_tail_lengths(total % size)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            rows = []
            for doc, queue, at, n, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(raw, dtype=f"<u{len(raw) // n}").astype("<u4")
                window, offset, token = place(phases, queue, at, at + n, size)
                start = token - at
                if len(window) and window[-1] == full:
                    # Cut once more where the last window is divided.
                    inner = tail[(tail > offset[-1]) & (tail < offset[-1] + n - start[-1])]
                    start = np.concatenate([start, start[-1] + inner - offset[-1]])
                    window = np.concatenate([window, np.full(len(inner), full)])
                    offset = np.concatenate([offset, inner])
                    own = window == full
                    which = np.searchsorted(tail, offset[own], side="right") - 1
                    window[own] += which
                    offset[own] -= tail[which]
                length = np.diff(start, append=n)
                sums = [zlib.crc32(ids[s : s + k]) for s, k in zip(start, length, strict=True)]
                same = np.ones(len(start), dtype=np.int64)
                rows.append(np.stack([same * doc, start, length, np.array(sums, dtype=np.int64), same * n, window, offset]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], names)

    return run


def pack(
    documents: DataFrame,
    tokenizer: str | None = None,
    size: int = WINDOW_TOKENS,
    favour: dict[str, float] | None = None,
    end_of_text: int = END_OF_TEXT,
) -> DataFrame:
    """Lay the tokens of all documents gaplessly into windows of ``size`` tokens.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Each
    text is encoded with the byte-level vocabulary file ``tokenizer`` (by default
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``), its added tokens' strings as
    those tokens, and closed with ``end_of_text``; a NULL or empty text is that
    token alone. Every window holds the sources in proportion to their tokens.
    A source of under ``LEAST_SHARE`` of all tokens does so over several windows:
    at any point of the small ones' queue it is within one of its documents of its
    share. ``favour`` draws a source at a multiple of that rate until it runs out.
    A NULL source counts as a small one. Only the last window can stay unfilled;
    it is divided into sequences whose lengths are powers of two.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids_crc32`` of the piece's ids as little-endian 32-bit
    numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    spark = documents.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    tokens = materialize(
        texts.mapInArrow(
            _tokenize(spark.sparkContext.broadcast(read_ranks(path)), read_added_tokens(path), end_of_text),
            "doc_id long, part long, source string, before long, doc_tokens long, ids binary",
        )
    )
    segments = materialize(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")))
    total = segments.agg(F.sum("n")).first()[0] or 0
    large = segments.where("source is not null").groupBy("source").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SHARE * total)
    queue = _number_in(_own_queues({row["source"]: row["n"] for row in large.collect()}, total))  # 100 at most
    rates = {source: max(float(rate), LEAST_RATE) for source, rate in (favour or {}).items()}
    rate = F.get(F.array(*map(F.lit, [1.0, *rates.values()])), _number_in(list(rates)))
    held = segments.groupBy(queue.alias("queue")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * rate).alias("weight")).collect()
    totals, weights = [0] * (1 + max((row["queue"] for row in held), default=0)), {row["queue"]: row["weight"] for row in held}
    for row in held:
        totals[row["queue"]] = row["n"]
    phases = schedule(totals, [weights.get(q, 0.0) for q in range(len(totals))], size)

    starts = materialize(_segment_starts(segments, "source")).withColumnsRenamed({"source": "of", "part": "by"})
    located = tokens.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("by"))).select(
        "doc_id", "source", queue.alias("queue"), (F.col("before") + F.col("start")).alias("at"), "total", "doc_tokens", "ids"
    )
    placed = located.where("queue > 0").select("doc_id", "queue", "at", "doc_tokens", "ids")
    if totals[0]:
        placed = placed.unionByName(_take_turns(located.where("queue = 0"), rate, weights[0]))
    return placed.mapInArrow(
        _pieces(phases, total, size),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def _number_in(names: list[str]) -> Column:
    """The place of the row's source in a short list, from 1, or 0."""
    return F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("source")), F.lit(0)).cast("int")


def _own_queues(large: dict[str, int], total: int) -> list[str]:
    """The large sources that get a queue of their own. If all others hold less
    than the least share, the smallest large one joins them."""
    names, rest = sorted(large, key=lambda s: (-large[s], s)), total - sum(large.values())
    if 0 < rest < LEAST_SHARE * total:
        names.pop()
    return names


def _take_turns(docs: DataFrame, rate: Column, weight: float) -> DataFrame:
    """Order the shared queue so that all its sources advance at an even pace."""
    # Sources start at different points of their first document, or all would have it at once.
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    turn = (F.col("at") + shift * F.col("doc_tokens")) / (F.col("total") * rate)
    mixed = docs.withColumn("turn", turn).withColumn("part", F.floor(F.col("turn") * (int(weight) // MIXED_TOKENS + 1)))
    starts = materialize(_segment_starts(materialize(mixed.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))), "queue"))
    earlier = Window.partitionBy("part").orderBy("turn", "source", "at").rowsBetween(Window.unboundedPreceding, -1)
    ahead = mixed.withColumn("ahead", F.coalesce(F.sum("doc_tokens").over(earlier), F.lit(0)))
    return ahead.join(starts.select("part", "start"), "part").select(
        "doc_id", "queue", (F.col("ahead") + F.col("start")).alias("at"), "doc_tokens", "ids"
    )


def _segment_starts(segments: DataFrame, key: str) -> DataFrame:
    """Where each part's tokens start among those of its key, and how many the key
    has. Sums run over blocks of parts first, so no window holds a key's whole list."""
    blocked = segments.withColumn("block", F.floor(F.col("part") / PARTS_IN_BLOCK))
    by_block = blocked.groupBy(key, "block").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "block").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_block.select(
        F.col(key).alias("of"), F.col("block").alias("at_block"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("ahead"),
        F.sum("held").over(Window.partitionBy(key)).alias("total"),
    )
    return blocked.join(ahead, F.col(key).eqNullSafe(F.col("of")) & (F.col("block") == F.col("at_block"))).select(
        key, "part", (F.col("ahead") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("start"), "total"
    )
