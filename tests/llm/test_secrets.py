"""Secrets: random strings against ordinary ones, and known forms against a plain search."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from rosterkit.llm import secrets

#: Made-up ordinary strings, all long enough to be judged.
ORDINARY = [
    "getElementsByClassNameNS", "AbstractSingletonProxyFactoryBean", "MAX_CONNECTION_POOL_SIZE_2", "org/articles/2024/05/overview",
    "usr/local/share/python3/site-packages", "internationalization-and-localization", "2024-01-01/2024-12-31", "1234567890123456789012",
    "x86_64-unknown-linux-gnu-gcc-12", "com/example/project/src/main/java", "=" * 40, "-" * 30,
]
ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567"]


@pytest.fixture(scope="module")
def gain(spark):
    return secrets.train(secrets.samples_from(spark.read.parquet(f"{scale_dir('sf0.001')}/documents.parquet")))


def test_random_strings_are_found_and_ordinary_ones_are_not(spark, gain):
    dice = random.Random(3)
    keys = ["".join(dice.choices(alphabet, k=size)) for alphabet in ALPHABETS for size in (24, 32, 40) for _ in range(50)]  # made up
    rows = [(i, f"a {text} b") for i, text in enumerate([*ORDINARY, *keys])]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), gain).collect()}
    assert not [ORDINARY[i] for i in found if i < len(ORDINARY)]
    assert len(found) >= 0.98 * len(keys)


def test_every_text_is_counted(spark):
    texts = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id") + 100_000, F.lit(" A1/b")).alias("text"))
    own = {r.text: r.n for r in secrets.samples_from(texts).where("NOT is_secret").collect()}
    assert own["word"] == own["A1/b"] == 9000 and sum(text.isdigit() and int(text) < 109_000 for text in own) >= 9000


def _plain(text):
    """Known forms by a search from left to right."""
    found = []
    for number, kind in enumerate(secrets.KINDS):
        found += [(m.start(), number, m.end()) for m in re.finditer(kind.pattern, text) if len(m[kind.group]) >= kind.least]
    return sorted(found)


def test_known_forms_as_in_a_plain_search(spark, gain):
    dice = random.Random(5)
    parts = ["token", "API_KEY", "apikey", "passwd", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abcdef", "é", "😀", "\n", "x-", "secret"]
    rows = [(i, "".join(dice.choices(parts, k=dice.randrange(60)))) for i in range(800)]  # made up
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), gain).collect()
    known = {r.doc_id: [tuple(s) for s in r.spans if s.kind < len(secrets.KINDS)] for r in found}
    assert {i: spans for i, spans in known.items() if spans} == {i: _plain(text) for i, text in rows if _plain(text)}
