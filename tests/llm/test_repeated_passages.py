"""Passages that differ only around a very common string."""

import numpy as np
import pyarrow as pa

from rosterkit.llm.repeated_passages import PREFIX, _Names, _first_ranks, remove_repeated_passages


def surrounded(n):
    """Different texts of 50 letters around one string that stands for each of them."""
    random = np.random.default_rng(7)
    letters = random.integers(97, 123, 400_000, dtype=np.uint8)
    at = int(np.argmin(_Names(letters).all(PREFIX)))
    texts = random.integers(97, 123, (n, 50), dtype=np.uint8)
    texts[:, 15 : 15 + PREFIX] = letters[at : at + PREFIX]
    return [row.tobytes().decode() for row in texts]


def test_a_common_string_in_many_surroundings_is_no_repeat(spark):
    texts = surrounded(300_000)
    assert len(set(texts)) == len(texts)
    found = remove_repeated_passages(spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts})))
    assert found.where("size(removed) > 0").count() == 0


def test_what_is_compared_takes_less_room_than_the_texts():
    random = np.random.default_rng(8)
    texts = [random.integers(97, 123, 2000, dtype=np.uint8).tobytes() for _ in range(2000)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    dealt = [row for part in _first_ranks(4)(iter([batch])) for row in part.column("live").to_pylist()]
    assert sum(map(len, dealt)) < sum(map(len, texts))
