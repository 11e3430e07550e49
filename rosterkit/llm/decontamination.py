"""Find passages of benchmark questions and answers in a corpus.

Words are runs of ASCII letters (A-Z lower-cased), digits and all characters
beyond ASCII; everything else separates them. An item's passages are its windows
of ten consecutive words, or the whole item if it is shorter. One Aho-Corasick
automaton holds all of them and reads each text once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches

WINDOW = 10
#: Characters of windows in one automaton, which then takes some 150 MB. A larger
#: benchmark is searched with several automata, one scan of the corpus for each.
AUTOMATON_CHARS = 4_000_000

_NORMAL = bytearray(b" " * 128 + bytes(range(128, 256)))
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _NORMAL[_c] = _c
    if _c > 0x60:
        _NORMAL[_c - 32] = _c
_NORMAL = bytes(_NORMAL)

_SCHEMA = (
    "doc_id long, n_words long, items array<string>, "
    "hits array<struct<first:long, after:long, start:long, end:long>>"
)
_HIT = pa.list_(pa.struct([(k, pa.int64()) for k in ("first", "after", "start", "end")]))


def windows(text: bytes | None, size: int = WINDOW) -> dict[str, int]:
    """The passages of one item as normalised text, with their word counts."""
    words = (text or b"").translate(_NORMAL).split()
    size = min(size, len(words))
    return {
        f" {b' '.join(words[i : i + size]).decode('latin-1')} ": size
        for i in range(len(words) - size + 1)
        if size
    }


def _automaton(items: list[tuple[str | None, bytes | None]]) -> ahocorasick.Automaton:
    owners: dict[str, tuple[int, set]] = {}
    for item, text in items:
        for passage, size in windows(text).items():
            owners.setdefault(passage, (size, set()))[1].add(item)
    found = ahocorasick.Automaton()
    for passage, owner in owners.items():
        found.add_word(passage, owner)
    if owners:
        found.make_automaton()
    return found


def _spans(text: bytes, ends: list[tuple[int, int]], spaces: np.ndarray) -> list[dict]:
    """Join overlapping and touching matches into runs of words, and map each
    run to character offsets of the original text."""
    matched = np.zeros(len(spaces) + 1, dtype=np.int64)
    for end, size in ends:
        after = int(np.searchsorted(spaces, end))
        matched[after - size] += 1
        matched[after] -= 1
    inside = np.concatenate(([False], np.cumsum(matched) > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    raw = np.frombuffer(text, dtype=np.uint8)
    word = np.concatenate(([False], np.frombuffer(text.translate(_NORMAL), dtype=np.uint8) != 32, [False]))
    starts, stops = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(~word[1:] & word[:-1])
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [
        {"first": int(a), "after": int(b), "start": int(characters[starts[a]]), "end": int(characters[stops[b - 1]])}
        for a, b in zip(edges[0::2], edges[1::2], strict=True)
    ]


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in in_small_batches(batches):
            n_words, items, hits = [], [], []
            for text in batch.column(1).to_pylist():
                words = (text or b"").translate(_NORMAL).split()
                n_words.append(len(words))
                owners: set = set()
                ends = []
                if words and len(automaton):
                    normal = b" " + b" ".join(words) + b" "
                    for end, (size, of) in automaton.iter(normal.decode("latin-1")):
                        ends.append((end, size))
                        owners |= of
                items.append(sorted(i for i in owners if i is not None))
                hits.append(_spans(text, ends, np.flatnonzero(np.frombuffer(normal, dtype=np.uint8) == 32)) if ends else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(hits, _HIT)],
                ["doc_id", "n_words", "items", "hits"],
            )

    return run


def _portions(benchmark: DataFrame, most: int) -> Iterator[list]:
    """The items in portions that one automaton can hold, one at a time."""
    portion, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        portion.append((row[0], bytes(row[1]) if row[1] is not None else None))
        size += WINDOW * len(row[1] or b"")
        if size >= most:
            yield portion
            portion, size = [], 0
    yield portion


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Benchmark passages in every document.

    Takes ``doc_id`` (unique) and ``text`` of the documents, ``item_id`` and
    ``text`` of the benchmark; other columns are ignored. Returns ``doc_id``,
    ``n_words``, the sorted ids of the ``items`` with a passage in the text, and
    ``hits``: disjoint runs of matched words, as word numbers ``first`` up to
    ``after`` and as character offsets ``start`` up to ``end`` of the original
    text. A NULL or empty text has no words and no hits; an item without words
    matches nothing; an item without an id marks words but is not listed.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    scans = [
        texts.mapInArrow(_scan(spark.sparkContext.broadcast(portion)), _SCHEMA)
        for portion in _portions(benchmark, automaton_chars)
    ]
    if len(scans) == 1:
        return scans[0]
    found = scans[0]
    for scan in scans[1:]:
        found = found.unionByName(scan)
    joined = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
    )
    return joined.withColumn("hits", F.expr(_JOIN_HITS))


#: Joins sorted runs that overlap or touch.
_JOIN_HITS = """
aggregate(hits, cast(array() as array<struct<first:bigint, after:bigint, start:bigint, end:bigint>>), (done, x) ->
  if(size(done) > 0 and element_at(done, -1).after >= x.first,
     concat(slice(done, 1, size(done) - 1), array(named_struct(
       'first', element_at(done, -1).first, 'after', greatest(element_at(done, -1).after, x.after),
       'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
     concat(done, array(x))))
"""


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One line per document: how many words and items matched, a digest of the
    item ids, and whether anything did."""
    return benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["after"] - x["first"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
