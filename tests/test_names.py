"""Names as links and as text: reporting lines and misspelt values."""

import random

import pytest

import oracle
from rosterkit.operators.misspellings import misspellings


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspellings_as_by_comparing_all_values(spark):
    dice = random.Random(2)
    values = {"".join(dice.choices("abÉ", k=dice.randrange(12))) for _ in range(250)}  # made up, so that many are alike
    counts = {value: dice.randrange(1, 5) for value in sorted(values)}
    rows = [(f" {value} ", None) for value, n in counts.items() for _ in range(n)]
    expected = {}
    for value, n in counts.items():
        near = [(-m, _distance(value.lower(), other.lower()), other) for other, m in counts.items() if m > n]
        near = [x for x in near if x[1] <= 2 and 4 * x[1] < len(value)]
        if near:
            expected[value] = min(near, key=lambda x: (x[0], x[1], x[2].encode()))
    found = misspellings(spark.createDataFrame(rows, "city string, state string"), ["city", "state"]).collect()
    assert {r.value: (-r.suggestion_rows, r.distance, r.suggestion) for r in found} == expected and len(expected) > 20
    assert misspellings(spark.createDataFrame([], "city string"), ["city"]).count() == 0
