"""Remove sentences that stand in a passage found earlier.

A passage is known by two or more sentences in a row that hold some words together. One that holds a single whole
sentence, between parts of two others, is known by that sentence and some words
beside it: of a passage of ``PASSAGE_WORDS`` words, at least half of what the
sentence leaves lies on one side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches
from rosterkit.session import materialize

#: Splits after each sentence and keeps every character. A mark inside a number, an
#: address or initials ends none.
SENTENCE_END = r"(?<=[.!?])(?=[^\S\n])|(?<=\n)(?=[^\n])"
#: Sentences in a row are a passage from so many words on.
LEAST_WORDS = 15
#: Every whole sentence in a repeated passage of so many words is found.
PASSAGE_WORDS = 50

_RUNS = pa.list_(pa.struct([("name", pa.int64()), ("at", pa.int32()), ("until", pa.int32())]))


def _runs(sentences: list[str] | None, least: int) -> list[tuple[int, int, int]]:
    """What a repeat of the text's sentences is known by: a name, and the first
    and last sentence that go with it."""
    held = [(i, words) for i, s in enumerate(sentences or []) if (words := s.split())]
    plain = [" ".join(words) for _, words in held]
    found = []
    for k, (i, words) in enumerate(held):
        size, last = len(words), k
        while last + 1 < len(held) and (last == k or size < least):
            last += 1
            size += len(held[last][1])
        # A short text is a passage as a whole.
        if last > k and size >= least or k == 0:
            found.append(("\n".join(plain[k : last + 1]), i, held[last][0]))
    for k, (i, words) in enumerate(held):
        beside = max(0, PASSAGE_WORDS - len(words) + 1) // 2
        if not beside:
            found.append((plain[k], i, i))
            continue
        if k and len(held[k - 1][1]) >= beside:
            found.append((f"{' '.join(held[k - 1][1][-beside:])}\n\n{plain[k]}", i, i))
        if k + 1 < len(held) and len(held[k + 1][1]) >= beside:
            found.append((f"{plain[k]}\n\n\n{' '.join(held[k + 1][1][:beside])}", i, i))
    return [(xxhash.xxh64_intdigest(name) - (1 << 63), i, j) for name, i, j in found]


def _name_runs(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            runs = [[dict(zip(("name", "at", "until"), run)) for run in _runs(s, least)] for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, _RUNS)], ["doc_id", "version", "runs"])

    return run


def remove_repeated_sentences(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Drop every sentence that, with the next ones up to ``least_words`` words or
    with the words beside it, also stands in a smaller document, or earlier in the same one.

    Takes ``doc_id`` and ``text``; other columns are ignored. White space around
    and inside a sentence doesn't count. A text of fewer words goes if a smaller
    document is the same; parts of sentences stay. NULL stays NULL. Rows that
    share an id are told apart by their text, and whole repeated rows are treated
    alike. A row without an id keeps its text.
    Returns ``doc_id, text, n_sentences, n_removed``.
    """
    parted = documents.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", SENTENCE_END, -1).alias("sentences"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Written once, as both the search for first places and that for repeats read it.
    named = materialize(parted.mapInArrow(_name_runs(least_words), f"doc_id {kind}, version long, runs array<struct<name:long,at:int,until:int>>"))
    spans = named.select("doc_id", "version", F.inline("runs"))
    place = F.struct("doc_id", "version", "at")
    # Written first, so that Spark can split a very common run over several tasks of the join.
    first = materialize(spans.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last"))
    again = spans.join(first, "name").where(place != F.col("first"))
    gone = again.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "until")).alias("runs"))
    covered = F.flatten(F.transform("runs", lambda run: F.sequence(run["at"], run["until"])))
    listed = gone.select("doc_id", "version", F.array_distinct(covered).alias("gone"))
    every = F.sequence(F.lit(0), F.size("sentences") - 1)
    kept = F.transform(F.array_except(every, "gone"), lambda i: F.get("sentences", i))
    return parted.join(listed, ["doc_id", "version"], "left").select(
        "doc_id",
        F.array_join(F.when(F.col("gone").isNull(), F.col("sentences")).otherwise(kept), "").alias("text"),
        F.when(F.col("sentences").isNull(), 0).otherwise(F.size("sentences")).alias("n_sentences"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"),
    )
