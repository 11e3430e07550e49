"""Group the spelling variants of a vocabulary: words that differ by one letter.

Words are followed through a trie of all words. A state is a word, a position in
it, a node of the trie and the number of edits so far, and goes on by joins with
the trie's edges. Of two words that differ by one letter, the first or the last half
agrees, so words are followed from both ends, each time with an edit allowed only in
the second half, where a node has few children.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches, lower_ascii
from rosterkit.session import materialize

#: A word is a run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Longer words take no part in the trie; they are compared by what is left of them without each letter.
TRIE_LETTERS = 24
#: Letters after an edit that must agree for a state to go over it.
LOOK_AHEAD = 3
_PRIME = (1 << 61) - 1


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = re.compile(LETTERS)
    for batch in in_small_batches(batches, 2048):
        counts = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(runs.findall(lower_ascii(text)))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word stands in the texts, in lower case (A to
    Z only). NULL and empty texts have none."""
    counted = documents.select("text").where("text IS NOT NULL").mapInArrow(_count_runs, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _near_in_trie(words: DataFrame) -> DataFrame:
    """``word, near`` for short words, each pair at least one way round.

    All words stand at all nodes of their second half before the first edit. One
    join with the edges takes each over the edit, onto a sibling of its next letter
    that continues with the same letters. A second one follows it to its end: no
    further edit is allowed, so there is only one way, which is taken in one step.
    """
    texts = materialize(
        words.select("word", F.lit("first").alias("half"), F.col("word").alias("text"))
        .unionByName(words.select("word", F.lit("last").alias("half"), F.reverse("word").alias("text")))
        .withColumn("size", F.length("text"))
    )
    at, text = F.col("position"), F.col("text")
    places = F.sequence(F.floor(F.col("size") / 2).cast("int"), F.col("size") - 1)
    states = texts.where("size > 0").select("*", F.explode(places).alias("position")).select(
        "word", "half", "size", F.left(text, at).alias("node"), F.substring(text, at + 1, F.lit(1)).alias("letter"),
        F.substring(text, at + 2, F.col("size")).alias("rest"), F.substring(text, at + 2, F.lit(LOOK_AHEAD)).alias("ahead"),
    )
    edges = states.select("half", "size", "node", "ahead", F.col("letter").alias("child")).distinct()
    replaced = states.join(edges, ["half", "size", "node", "ahead"]).where("child != letter")
    edited = replaced.select("word", "half", F.concat("node", "child", "rest").alias("text")).unionByName(
        states.select("word", "half", F.concat("node", "rest").alias("text"))
    )
    return materialize(edited.join(texts.select(F.col("word").alias("near"), "half", "text"), ["half", "text"]).select("word", "near"))


def _without_each_letter(word: str) -> list[int]:
    """Hashes of the word without its first letter, without its second, and so on;
    last that of the whole word. Takes time in proportion to the word's length."""
    base, before, power, after = 1_000_003, [0], [1], [0]
    for letter in word:
        before.append((before[-1] * base + ord(letter)) % _PRIME)
        power.append(power[-1] * base % _PRIME)
    for k, letter in enumerate(reversed(word)):
        after.append((after[-1] + ord(letter) * power[k]) % _PRIME)
    size = len(word)
    return [(before[i] * power[size - 1 - i] + after[size - 1 - i]) % _PRIME for i in range(size)] + [before[-1]]


def _list_rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for id, word in zip(*(column.to_pylist() for column in batch.columns)):
            rests = _without_each_letter(word)
            places = pa.array([*range(len(word)), -1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([id] * len(rests)), places, pa.array(rests, pa.int64())], ["id", "place", "rest"])


def _near_by_rests(words: DataFrame) -> DataFrame:
    """``word, near`` for long words, each pair at least one way round. Each
    word gives as many short rows as it has letters."""
    named = words.select(F.xxhash64("word").alias("id"), "word")
    rests = materialize(named.mapInArrow(_list_rests, "id long, place int, rest long"))
    other = rests.select(F.col("id").alias("near_id"), F.col("place").alias("near_place"), "rest")
    replaced = rests.where("place >= 0").join(other.withColumnRenamed("near_place", "place"), ["place", "rest"]).where("id < near_id")
    left_out = rests.where("place >= 0").join(other.where("near_place = -1"), "rest")
    pairs = replaced.select("id", "near_id", "place").unionByName(left_out.select("id", "near_id", "place"))
    once = pairs.groupBy("id", "near_id").agg(F.min("place").alias("place"))
    found = once.join(named, "id").join(named.select(F.col("word").alias("near"), F.col("id").alias("near_id")), "near_id")

    def rest(word: str) -> Column:
        return F.concat(F.left(word, F.col("place")), F.substring(F.col(word), F.col("place") + 2, F.length(word)))

    same = rest("word") == F.when(F.length("word") == F.length("near"), rest("near")).otherwise(F.col("near"))
    return found.where(same).select("word", "near")


def near_words(words: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """``word, near``: all pairs of the given distinct words that differ by one
    inserted, deleted or replaced letter, both ways round."""
    size = F.length("word")
    pairs = _near_in_trie(words.where(size <= trie_letters).select("word"))
    long = materialize(words.where(size >= trie_letters).select("word"))
    if not long.where(size > trie_letters).isEmpty():
        pairs = pairs.unionByName(_near_by_rests(long))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).where("word != near").distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where a word's form, that one's form and so on lead. Every
    round doubles the steps; a form is at least twice as frequent as its word,
    so chains are short and never run in a circle."""
    ahead = materialize(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = materialize(ahead.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if ahead.where("moved").isEmpty():
            return forms.join(ahead.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        ahead = ahead.drop("moved")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Which frequent word each word of the documents is probably a variant of.

    Takes ``text``; other columns are ignored, and so are words with fewer letters
    or occurrences than asked for. NULL and empty texts have no words; repeated
    documents count as often as they stand there. Very long texts and words take
    time in proportion to their length.
    Returns ``word, form, root, n, n_near, form_n``: the word's number of
    occurrences and of words one letter away; of these the most frequent one
    (ties: the first in code-point order), if it occurs at least twice as often,
    else NULL; and the word that forms of forms end in, at least the word itself.
    """
    words = materialize(count_words(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    usual = -F.col("best.col1") >= 2 * F.col("n")
    forms = materialize(
        joined.select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.col1")).alias("form_n"),
        )
    )
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
