"""Phrases against plain counting, and transducers against what they were built from."""

import random
import re
from collections import Counter

from rosterkit.llm import phrases as P


def _texts() -> list[tuple]:
    rng = random.Random(2)
    words = ["of", "the", "new", "York", "city", "é", "ab", "a", "x-1"]
    marks = ["", "", "", "", ",", ".", "\n", "\t"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choice(words) + rng.choice(marks) for _ in range(40)), 1) for _ in range(200)]
    return [*rows, ("en", None, 1), ("fr", "", 1), ("de", " ,; ", 1), ("es", "so " * 50_000, 1)]


def _plainly(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    result = {}
    for (lang, *words), a in found.items():
        if any(2 * b >= a for p, b in found.items() if p[0] == lang and len(p) == 4 and len(words) == 2 and words in (list(p[1:3]), list(p[2:]))):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return [(lang, i + 1, p, -a, l, r, sizes[lang], -s) for lang in sorted(result) for i, (s, a, p, l, r) in enumerate(sorted(result[lang])[:most])]


def test_same_as_plain_counting(spark):
    table = spark.createDataFrame(_texts(), "lang string, text string, n int").repartition(5)
    # Small ranges, so that phrases, their starts and their parts lie in different ones.
    for occurrences in (300, P.RANGE_OCCURRENCES):
        found = P.mine_phrases(table, least=10, most=60, occurrences=occurrences)
        assert sorted(tuple(r) for r in found.collect()) == _plainly(_texts(), 10, 60)
    assert P.mine_phrases(table.limit(0)).count() == 0


def test_transducers_keep_and_add_counts():
    shards = [[["a", "b", "c"], ["b", "c"]], [["a", "b"], ["d", "b", "c"]], [["d"]]]
    built = [P.build(*P.count_phrases(shard)) for shard in shards]
    united = P.unite(built)
    asked = [("a",), ("b", "c"), ("a", "b", "c"), ("d", "b"), ("c", "b"), ("z",), ("d",)]
    assert P.compose(united, asked) == [2, 3, 1, 1, 0, 0, 2]
    # "b c" after "d" and after the start of another phrase share their last state.
    assert len(united.labels) < len(P.expand(united)[0])
