"""Spelling variants against a comparison of all words with each other."""

import random

from rosterkit.llm.spelling_variants import count_words, near_words, spelling_variants


def _one_letter_away(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _invented_words() -> list[str]:
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(250)}
    long = "".join(rng.choice("xyz") for _ in range(60))
    return sorted(words | {long[:n] for n in (9, 10, 11, 12, 13, 40)} | {long[:20] + "é" + long[21:40], "aaaaaaaaaa", "aaaaaaaaaaa"})


def test_all_pairs_are_found(spark):
    words = _invented_words()
    expected = {(a, b) for a in words for b in words if _one_letter_away(a, b)}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    # Both ways of comparing and the edge between them are used.
    for limit in (13, 10):
        assert {tuple(r) for r in near_words(table, limit).select("word", "near").collect()} == expected


def test_forms_and_roots(spark):
    # Made-up misspellings: two steps lead from "gardenss" to the usual word.
    counts = {"garden": 40, "gardn": 3, "gardens": 15, "gardenss": 5, "other": 3, "othar": 3, "tiny": 9, "rare": 1, "rareword": 2}
    texts = [(f"{w.upper()}, " * n, "extra column") for w, n in counts.items()]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(texts, "text string, n string")).collect()}
    assert set(found) == {"garden", "gardn", "gardens", "gardenss", "other", "othar"}
    assert found["gardenss"][1:] == ("gardens", "garden", 5, 1, 15)
    assert found["gardens"][1:] == ("garden", "garden", 15, 2, 40)
    assert found["garden"][1:] == (None, "garden", 40, 2, None)
    assert found["other"][1:] == (None, "other", 3, 1, None)


def test_odd_texts(spark):
    texts = [(None,), ("",), ("Été ÉTÉ x1y",), ("a" * 200_000,), ("a" * 200_000,), ("a" * 200_000 + " " + "a" * 200_001,)]
    documents = spark.createDataFrame(texts, "text string")
    assert sorted(r.word for r in count_words(documents).where("length(word) < 9").collect()) == ["x", "y", "ÉtÉ", "Été"]
    found = spelling_variants(documents, least_count=1).where("length(word) > 9").collect()
    assert sorted((len(r.word), r.n, r.n_near) for r in found) == [(200_000, 3, 1), (200_001, 1, 1)]
    assert spelling_variants(documents.limit(0)).count() == 0
