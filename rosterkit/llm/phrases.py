"""Mine phrases whose words occur together far more often than apart.

Every task counts the word sequences of its texts and builds weighted acyclic
automata from them, a count transducer for each range of phrases. All transducers
of a range are united and their weights summed. The parts that a phrase can be
cut into are then looked up by composing them with the united transducers.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches, lower_ascii
from rosterkit.session import materialize

PIECE_END = re.compile("[.,;:!?\n-\r]")
WORD = re.compile("[^ \t]+")
#: The longest phrase. Up to two million words, a phrase's word numbers fit into 64 bits.
LONGEST = 3
_BITS = 21
#: A task counts about so many words at a time.
BLOCK_WORDS = 1_000_000
#: A range of phrases holds about so many occurrences, so one task can unite it.
RANGE_OCCURRENCES = 6_000_000
#: Phrases that ranges are cut at come from about so many documents.
SAMPLE_DOCUMENTS = 2_000

Phrase = tuple[str, ...]


class Transducer(NamedTuple):
    """A weighted acyclic automaton over words. State ``s`` has the arcs
    ``starts[s]`` up to ``starts[s + 1]``, sorted by word; an arc's weight is the
    count of the phrase that ends there. States with equal arcs are stored once,
    state 0 has none and the last one is the start."""

    words: list[str]
    starts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray


def build(words: list[str], phrases: np.ndarray, counts: np.ndarray) -> Transducer:
    """The transducer of sorted phrases: a row of word numbers for each, filled up
    with -1. The parts that phrases start with must be among them.

    As phrases come in order, a state is complete when the next phrase leaves it,
    and a register finds an equal one made before."""
    register, starts = {b"": 0}, [0, 0]
    arcs: list[np.ndarray] = []
    targets = np.zeros(len(phrases), dtype=np.int64)
    depth = (phrases >= 0).sum(axis=1)
    for level in range(LONGEST, 0, -1):
        own = np.flatnonzero(depth == level)
        if not len(own):
            continue
        table = np.stack([phrases[own, level - 1], counts[own], targets[own]], axis=1)
        parents = np.searchsorted(np.flatnonzero(depth == level - 1), own) - 1 if level > 1 else np.zeros(len(own), dtype=np.int64)
        edges = np.flatnonzero(np.diff(parents, prepend=-1, append=parents[-1] + 1))
        raw, states = table.tobytes(), []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            key = raw[a * 24 : b * 24]
            state = register.get(key)
            if state is None:
                state = register[key] = len(register)
                arcs.append(table[a:b])
                starts.append(starts[-1] + b - a)
            states.append(state)
        if level > 1:
            targets[np.flatnonzero(depth == level - 1)[parents[edges[:-1]]]] = states
    table = np.concatenate(arcs) if arcs else np.empty((0, 3), dtype=np.int64)
    return Transducer(words, np.array(starts, dtype=np.int32), table[:, 0].astype(np.int32), table[:, 1], table[:, 2].astype(np.int32))


def expand(t: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """The phrases and counts that a transducer was built from."""
    rows = np.full((1, LONGEST), -1, dtype=np.int64)
    states, found, counts = np.array([len(t.starts) - 2]), [], []
    for level in range(LONGEST):
        sizes = t.starts[states + 1] - t.starts[states]
        arcs = np.arange(sizes.sum()) + np.repeat(t.starts[states] - (np.cumsum(sizes) - sizes), sizes)
        rows = np.repeat(rows, sizes, axis=0)
        rows[:, level] = t.labels[arcs]
        states = t.targets[arcs]
        found.append(rows)
        counts.append(t.weights[arcs])
    return np.concatenate(found), np.concatenate(counts)


def compose(t: Transducer, parts: Iterable[Phrase]) -> list[int]:
    """The count of each part; 0 if the transducer doesn't have it."""
    number, weights = {w: i for i, w in enumerate(t.words)}, []
    for part in parts:
        state, weight = len(t.starts) - 2, 0
        for word in part:
            low, high, label = int(t.starts[state]), int(t.starts[state + 1]), number.get(word, -1)
            arc = low + int(np.searchsorted(t.labels[low:high], label))
            if label < 0 or arc == high or t.labels[arc] != label:
                weight = 0
                break
            state, weight = t.targets[arc], int(t.weights[arc])
        weights.append(weight)
    return weights


def _united(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort phrases and sum the counts of equal ones."""
    if not len(phrases):
        return phrases, counts
    if phrases.max() < (1 << _BITS) - 1:
        order = np.argsort((phrases[:, 0] + 1 << 2 * _BITS) + (phrases[:, 1] + 1 << _BITS) + phrases[:, 2] + 1, kind="stable")
    else:
        order = np.lexsort(phrases.T[::-1])
    phrases, counts = phrases[order], counts[order]
    new = np.flatnonzero(np.r_[True, (phrases[1:] != phrases[:-1]).any(axis=1)])
    return phrases[new], np.add.reduceat(counts, new)


def unite(parts: Iterable[Transducer], least: int = 1) -> Transducer:
    """One transducer with the summed weights of all, without phrases rarer than
    ``least``: a phrase is never more frequent than what it starts with."""
    parts = list(parts)
    words = sorted({w for t in parts for w in t.words})
    number = {w: i for i, w in enumerate(words)}
    phrases, counts = zip(*map(expand, parts))
    renumbered = [np.array([*(number[w] for w in t.words), -1], dtype=np.int64)[p] for t, p in zip(parts, phrases)]
    rows, sums = _united(np.concatenate(renumbered), np.concatenate(counts))
    return _packed(words, rows[sums >= least], sums[sums >= least])


def _packed(words: list[str], phrases: np.ndarray, counts: np.ndarray) -> Transducer:
    """A transducer of sorted phrases with only the words they need. What a phrase
    starts with gets no count here if it lies in an earlier range."""
    starts = [phrases]
    for size in range(1, LONGEST):
        cut = phrases[phrases[:, size] >= 0].copy()
        cut[:, size:] = -1
        starts.append(cut)
    added = sum(map(len, starts)) - len(phrases)
    phrases, counts = _united(np.concatenate(starts), np.concatenate([counts, np.zeros(added, dtype=np.int64)]))
    used = np.unique(phrases[phrases >= 0])
    number = np.full(len(words) + 1, -1, dtype=np.int64)
    number[used] = np.arange(len(used))
    return build([words[i] for i in used.tolist()], number[phrases], counts)


def pieces(text: str) -> Iterator[list[str]]:
    """The words between two marks, in lower case (A to Z only)."""
    for piece in PIECE_END.split(lower_ascii(text)):
        yield WORD.findall(piece)


def count_phrases(texts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All phrases of some pieces, sorted, with their counts: the different words,
    and a row of word numbers for each phrase, filled up with -1."""
    words = sorted({w for piece in texts for w in piece})
    number = {w: i for i, w in enumerate(words)}
    ids = np.array([*(i for piece in texts for i in (*map(number.__getitem__, piece), -1)), *[-1] * LONGEST], dtype=np.int64)
    size, rows = len(ids) - LONGEST, []
    live, phrase = np.ones(size, dtype=bool), np.full((size, LONGEST), -1, dtype=np.int64)
    for k in range(LONGEST):
        live &= ids[k : k + size] >= 0
        phrase[live, k] = ids[k : k + size][live]
        rows.append(phrase[live].copy())
    phrases = np.concatenate(rows)
    return words, *_united(phrases, np.ones(len(phrases), dtype=np.int64))


def _by_range(words: list[str], phrases: np.ndarray, counts: np.ndarray, bounds: list[Phrase]) -> Iterator[tuple[int, Transducer]]:
    """Cut sorted phrases at the bounds, each the last phrase of its range."""

    def phrase(i: int) -> Phrase:
        return tuple(words[w] for w in phrases[i].tolist() if w >= 0)

    edges = [0, *(bisect_right(range(len(phrases)), bound, key=phrase) for bound in bounds), len(phrases)]
    for n, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            yield n, _packed(words, phrases[a:b], counts[a:b])


_SCHEMA = "lang string, part int, n long, words array<string>, starts array<int>, labels array<int>, weights array<long>, targets array<int>"
_ARROW = pa.schema([
    ("lang", pa.string()), ("part", pa.int32()), ("n", pa.int64()), ("words", pa.list_(pa.string())), ("starts", pa.list_(pa.int32())),
    ("labels", pa.list_(pa.int32())), ("weights", pa.list_(pa.int64())), ("targets", pa.list_(pa.int32())),
])


def _count_shard(bounds: dict[str, list[Phrase]]):
    """Transducers of a task's texts, by language and range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[list[str]]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            n = sizes.pop(lang)
            for part, t in _by_range(*count_phrases(held.pop(lang)), bounds.get(lang, [])):
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((lang, part, n, *t), _ARROW)], schema=_ARROW)
                n = 0  # a block's words count once

        for batch in in_small_batches(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = [piece for piece in pieces(text) if piece]
                held[lang] += found
                sizes[lang] += sum(map(len, found))
                if sizes[lang] >= BLOCK_WORDS:
                    yield from flush(lang)
        for lang in [lang for lang, n in sizes.items() if n]:
            yield from flush(lang)

    return run


def _sample_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        rows = []
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = [piece[i : i + LONGEST] for piece in pieces(text) for i in range(len(piece))]
            rows += [(lang, phrase, len(found) / min(len(found), 50)) for phrase in found[:: -(-len(found) // 50) or 1]]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.list_(pa.string()), pa.float64()))], ["lang", "phrase", "words"])


def _bounds(texts: DataFrame, occurrences: int) -> dict[str, list[Phrase]]:
    """Where to cut each language's phrases into ranges of about equal size,
    judged by a sample. The choice changes no result."""
    every = max(1, texts.count() // SAMPLE_DOCUMENTS)
    some = texts.where(F.pmod(F.xxhash64("text", F.lit(5)), F.lit(every)) == 0)
    sample = defaultdict(list)
    for row in some.mapInArrow(_sample_phrases, "lang string, phrase array<string>, words double").collect():
        sample[row["lang"]].append((tuple(row["phrase"]), row["words"] * every * LONGEST))
    bounds = {}
    for lang, phrases in sample.items():
        phrases.sort()
        reached = np.cumsum([n for _, n in phrases])
        cuts = np.searchsorted(reached, np.arange(occurrences, reached[-1], occurrences))
        bounds[lang] = sorted({phrases[i][0] for i in cuts.tolist()})
    return bounds


def _transducers(group: pd.DataFrame) -> list[Transducer]:
    return [Transducer(list(r.words), *(np.asarray(x, dtype=np.int64) for x in (r.starts, r.labels, r.weights, r.targets))) for r in group.itertuples(index=False)]


def _unite_range(least: int):
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, int(group["n"].sum()), *unite(_transducers(group), least))], columns=_ARROW.names)

    return run


def _list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, t in zip(batch.column(0).to_pylist(), _transducers(batch.to_pandas())):
            phrases, counts = expand(t)
            long = (phrases[:, 1] >= 0) & (counts > 0)
            listed = [[t.words[w] for w in row if w >= 0] for row in phrases[long].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(listed), pa.string()), pa.array(listed, pa.list_(pa.string())), pa.array(counts[long])], ["lang", "words", "a"])


def _place_parts(bounds: dict[str, list[Phrase]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [bisect_left(bounds.get(lang, []), tuple(words)) for lang, words in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())], ["lang", "words", "part"])

    return run


def _look_up(key: tuple, asked: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    counts = compose(_transducers(counted)[0], asked["words"]) if len(asked) else []
    return pd.DataFrame({"lang": asked["lang"], "phrase": asked["words"].map(" ".join), "f": counts})


def mine_phrases(documents: DataFrame, least: int = 10, most: int = 2000, occurrences: int = RANGE_OCCURRENCES) -> DataFrame:
    """The ``most`` most closely bound phrases of two or three words in each language.

    Takes ``text`` and ``lang`` (NULL: ``und``); other columns are ignored. NULL and
    empty texts have no words, repeated rows count again, and texts are read whole.
    Phrases never reach over a mark or a line end. One is scored by its count ``a``,
    at least ``least``, and those of the two parts it can be cut into, ``l`` and
    ``r``: ``1000000 * a * a / (l * r)``, rounded down; the cut with the lowest score
    counts. A phrase is left out if a longer one around it is at least half as
    frequent. Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` the words
    of the language; ties go by count and then by code points.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    bounds = _bounds(texts, occurrences)
    shards = texts.mapInArrow(_count_shard(bounds), _SCHEMA)
    united = materialize(shards.groupBy("lang", "part").applyInPandas(_unite_range(least), _SCHEMA))
    found = materialize(united.drop("part", "n").mapInArrow(_list_phrases, "lang string, words array<string>, a long").withColumn("phrase", F.array_join("words", " ")))

    def cut(k: F.Column) -> F.Column:
        return F.struct(k.alias("k"), F.slice("words", 1, k).alias("first"), F.slice("words", k + 1, F.size("words")).alias("rest"))

    cuts = found.select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("words")).distinct()
    placed = parts.mapInArrow(_place_parts(bounds), "lang string, words array<string>, part int")
    counts = materialize(
        placed.groupBy("lang", "part").cogroup(united.groupBy("lang", "part")).applyInPandas(_look_up, "lang string, phrase string, f long")
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    counted = cuts.withColumn("first", F.array_join("first", " ")).withColumn("rest", F.array_join("rest", " ")).join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    # Products of counts can pass 64 bits.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    scored = counted.withColumn("square", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("apart", l * r).withColumn("score", F.expr("square div apart"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2)))
    around = found.where(F.size("words") == 3).select("lang", inner.alias("words"), "a").groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    sizes = united.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
