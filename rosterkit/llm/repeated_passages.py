"""Remove passages that an earlier document already has, byte for byte.

Positions are ranked by the string that starts there, first by a short prefix
and then by a prefix twice as long or more, made from the ranks of its parts;
positions whose rank no other document shares drop out in between. A rank is a
64-bit name of the string, so equal strings get equal ranks in every task and
Spark only has to bring equal ranks together.

Not every position needs the first ranking. Of all short strings inside one of
50 bytes, the one with the smallest name stands for it. Neighbouring 50-byte
strings mostly share it and form a run, and equal passages have equal runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches
from rosterkit.llm.shingles import mix, powers
from rosterkit.session import materialize

LENGTH = 50
PREFIX = 20
SEGMENT = 1 << 19
BUCKET_BYTES = 16 << 20

_VALUES = np.random.default_rng(50).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FIELDS = {"whole": "<u8", "rank": "<u4", "doc": "<i8", "start": "<u4", "end": "<u4"}
_SPANS = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = "doc_id long, span long, open boolean"


class _Names:
    """Names of any substrings of a byte array, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(_VALUES[data] * up[: len(data)])))

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _pack(runs: dict[str, np.ndarray]) -> bytes:
    """Runs as compressed bytes, the first byte of every number before all second
    ones. Documents are given by their distance from the run before and ends by
    that from the start, so all but the lowest bytes are mostly zero."""
    runs = runs | {"doc": np.diff(runs["doc"], prepend=0), "end": runs["end"] - runs["start"]}
    columns = (runs[k].astype(kind) for k, kind in _FIELDS.items())
    planes = b"".join(c.view("u1").reshape(len(c), -1).T.tobytes() for c in columns)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(parts: Iterable[bytes]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(k).itemsize for k in _FIELDS.values())
    found = {k: [np.empty(0, kind)] for k, kind in _FIELDS.items()}
    for part in parts:
        packed = pa.decompress(part[8:], int.from_bytes(part[:8], "little"), "zstd", asbytes=True)
        planes, at = np.frombuffer(packed, "u1").reshape(width, -1), 0
        for k, kind in _FIELDS.items():
            found[k].append(np.ascontiguousarray(planes[at : at + np.dtype(kind).itemsize].T).view(kind).ravel())
            at += np.dtype(kind).itemsize
        found["doc"][-1] = np.cumsum(found["doc"][-1])
    runs = {k: np.concatenate(v) for k, v in found.items()}
    return runs | {"end": runs["end"] + runs["start"]}


def _take(columns: dict[str, np.ndarray], which: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[which] for k, v in columns.items()}


def _pieces(docs: list[int], texts: list[bytes | None]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in groups of about one segment; longer ones in several pieces that
    overlap so far that each 50-byte string lies in exactly one."""
    group, size = [], 0
    for doc, text in zip(docs, texts, strict=True):
        for at in range(0, len(text or b"") - LENGTH + 1, SEGMENT):
            piece = text[at : at + SEGMENT + LENGTH - 1]
            if size + len(piece) > SEGMENT + LENGTH and group:
                yield group
                group, size = [], 0
            group.append((doc, at, piece))
            size += len(piece)
    if group:
        yield group


def _runs(group: list[tuple[int, int, bytes]]) -> dict[str, np.ndarray]:
    """Runs of neighbouring 50-byte strings with one least prefix name."""
    data = np.frombuffer(b"".join(piece for *_, piece in group), dtype=np.uint8)
    names = _Names(data)
    least = _least(names.all(PREFIX), LENGTH - PREFIX + 1)
    ends = np.cumsum([len(piece) for *_, piece in group])
    begins = np.concatenate(([0], ends[:-1]))
    new = np.concatenate(([True], least[1:] != least[:-1]))
    new[begins] = True
    new[ends[:-1] - LENGTH + 1] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(least))
    piece = np.searchsorted(ends, start, side="right")
    inside = start <= ends[piece] - LENGTH
    start, end, piece = start[inside], end[inside], piece[inside]
    shift = np.array([at for _, at, _ in group]) - begins
    return {
        "rank": least[start],
        "whole": least[start] ^ mix(names.of(start, end + LENGTH - 1) + np.uint64(1)),
        "doc": np.array([doc for doc, *_ in group])[piece],
        "start": start + shift[piece],
        "end": end + shift[piece],
    }


def _has_earlier(rank: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries share their rank with one of a smaller document."""
    order = np.lexsort((doc, rank))
    new = np.concatenate(([True], rank[order][1:] != rank[order][:-1]))[: len(order)]
    first = doc[order][np.flatnonzero(new)]
    found = np.empty(len(rank), dtype=bool)
    found[order] = doc[order] > first[np.cumsum(new) - 1] if len(order) else False
    return found


def _deal(runs: dict[str, np.ndarray], settled: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of ranks, and one with the runs already settled.

    Inside a bucket the upper half of a rank tells the prefixes apart: two that
    share it are only looked at once more. Settled runs need no names at all."""
    live = _take(runs, ~settled)
    bucket = (live["rank"] % np.uint64(buckets)).astype(np.int64)
    live["rank"] = live["rank"] >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, _pack(_take(live, order[i:j])), None) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    if settled.any():
        done = _take(runs, settled)
        nameless = np.zeros(len(done["doc"]), "u8")
        rows.append((int(runs["rank"][0] % np.uint64(buckets)), None, _pack(done | {"whole": nameless, "rank": nameless})))
    bucket, live, done = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(live, pa.binary()), pa.array(done, pa.binary())], ["bucket", "live", "settled"])


def _first_ranks(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches, 2500):
            groups = [_runs(g) for g in _pieces(*(c.to_pylist() for c in batch.columns))]
            if groups:
                runs = {k: np.concatenate([g[k] for g in groups]) for k in _FIELDS}
                yield _deal(runs, _has_earlier(runs["whole"], runs["doc"]), buckets)

    return run


def _rows(covered: dict[str, np.ndarray], still: dict[str, np.ndarray]) -> pd.DataFrame:
    """Spans of covered bytes, and runs that are still open, each as one number."""
    start = np.concatenate([covered["start"], still["start"]]).astype(np.int64)
    end = np.concatenate([covered["end"].astype(np.int64) + LENGTH - 1, still["end"]])
    return pd.DataFrame({
        "doc_id": np.concatenate([covered["doc"], still["doc"]]),
        "span": start << 32 | end,
        "open": np.arange(len(start)) >= len(covered["start"]),
    })


def _settle(last: bool):
    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        runs, done = _unpack(bucket["live"].dropna()), _unpack(bucket["settled"].dropna())
        earlier = _has_earlier(runs["whole"], runs["doc"])
        covered = _take(runs, earlier)
        covered = {k: np.concatenate([covered[k], done[k]]) for k in _FIELDS}
        rest = _take(runs, ~earlier)
        if last or not len(rest["doc"]):
            return _rows(covered, _take(rest, slice(0)))
        # The short prefix recurs in another document, though the whole run doesn't.
        ranks, which = np.unique(rest["rank"], return_inverse=True)
        low, high = np.full(len(ranks), np.iinfo("i8").max), np.full(len(ranks), np.iinfo("i8").min)
        np.minimum.at(low, which, rest["doc"])
        np.maximum.at(high, which, rest["doc"])
        return _rows(covered, _take(rest, (low < high)[which]))

    return run


def _spans(column: pa.Array) -> Iterator[np.ndarray]:
    """Starts and ends of each document's spans."""
    for row in column:
        both = row.values.to_numpy() if row.is_valid else np.empty(0, np.int64)
        yield np.stack([both >> 32, both & 0xFFFFFFFF], axis=1)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as they travel between tasks."""
    for batch in in_small_batches(batches, 2500):
        texts = [t and len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])


def _unpack_texts(column: pa.Array) -> list[bytes | None]:
    return [t and pa.decompress(t[8:], int.from_bytes(t[:8], "little"), "zstd", asbytes=True) for t in column.to_pylist()]


def _second_ranks(buckets: int):
    """Rank the strings of open runs by all their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches, 2500):
            found = []
            for doc, text, spans in zip(batch.column(0).to_pylist(), _unpack_texts(batch.column(1)), _spans(batch.column(2)), strict=True):
                found += [(doc, a, text[a : b + LENGTH - 1]) for a, b in spans.tolist()]
            for at in range(0, len(found), 20_000):
                some = found[at : at + 20_000]
                sizes = np.array([len(t) for *_, t in some])
                names = _Names(np.frombuffer(b"".join(t for *_, t in some), dtype=np.uint8))
                begins = np.cumsum(sizes) - sizes
                counts = sizes - LENGTH + 1
                piece = np.repeat(np.arange(len(some)), counts)
                inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                place = begins[piece] + inner
                start = np.array([a for _, a, _ in some])[piece] + inner
                rank = names.of(place, place + LENGTH)
                runs = {"whole": rank, "rank": rank, "doc": np.array([d for d, *_ in some])[piece], "start": start, "end": start + 1}
                yield _deal(runs, _has_earlier(rank, runs["doc"]), buckets)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        kept, removed = [], []
        for text, spans in zip(_unpack_texts(batch.column(1)), _spans(batch.column(2)), strict=True):
            text = text or b""
            if not len(spans):
                kept.append(text)
                removed.append([])
                continue
            depth = np.bincount(spans[:, 0], minlength=len(text) + 1) - np.bincount(spans[:, 1], minlength=len(text) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
            kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
            removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(_SPANS))], ["doc_id", "kept", "removed"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document
    with a smaller id.

    Takes ``doc_id`` (unique, not NULL) and ``text``; other columns are ignored.
    Texts are their UTF-8 bytes, NULL is empty, and no string reaches over the
    end of a text. All strings are judged on the input, not on what is left.
    Returns ``doc_id``, the remaining bytes ``kept``, and the ``removed`` runs
    of bytes as ``start`` and ``end``. A cut may split a character.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    dealt = "bucket long, live binary, settled binary"
    first = materialize(texts.mapInArrow(_first_ranks(buckets), dealt).groupBy("bucket").applyInPandas(_settle(False), _FOUND))
    still = first.where("open").groupBy("doc_id").agg(F.collect_list("span").alias("open"))
    # The condition stands here, so that both joins below read the same shuffle.
    packed = texts.mapInArrow(_pack_texts, "doc_id long, text binary").where("doc_id is not null")
    second = (
        packed.join(still, "doc_id")
        .select("doc_id", "text", "open")
        .mapInArrow(_second_ranks(buckets), dealt)
        .groupBy("bucket")
        .applyInPandas(_settle(True), _FOUND)
    )
    covered = first.unionByName(second).where("not open").groupBy("doc_id").agg(F.collect_list("span").alias("covered"))
    return packed.join(covered, "doc_id", "left").select("doc_id", "text", "covered").mapInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start:long, end:long>>"
    )


def repeated_passage_report(documents: DataFrame) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeated_passages(documents).select(
        "doc_id",
        (F.octet_length("kept") + size).alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
