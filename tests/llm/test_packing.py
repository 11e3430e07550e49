"""The mixture of sources in windows, where most sources are small."""

import collections
import os

import numpy as np
import tiktoken
import tokenizers

from rosterkit.llm.packing import SPLIT, encode_whole, pack, read_ranks


def test_few_long_documents_and_many_small_sources(spark):
    random = np.random.default_rng(11)
    prose = lambda n: " ".join(f"word{w}" for w in random.integers(0, 400, n))
    rows = [(i, f"small{i // 10}", prose(20)) for i in range(3000)] + [(5000 + i, "long", prose(2600)) for i in range(10)]
    found = pack(spark.createDataFrame(rows, "doc_id long, source string, text string"), size=512, favour={"long": 2.0, "small7": 3.0}).collect()
    source = {i: s for i, s, _ in rows}
    windows = max(r.sequence_id for r in found)
    early, total, longest = collections.Counter(), collections.Counter(), max(r.doc_tokens for r in found if source[r.doc_id] != "long")
    for r in found:
        total[source[r.doc_id]] += r.length
        early[source[r.doc_id]] += r.length * (r.sequence_id < windows // 4)
    # A small part of the documents holds a large part of the tokens, and is drawn at twice its rate.
    share = total["long"] / total.total()
    assert share > 0.25 and abs(early["long"] / early.total() - 2 * share / (1 + share)) < 0.02
    small = [s for s in total if s not in ("long", "small7")]
    pace = sum(early[s] for s in small) / sum(total[s] for s in small)
    assert all(abs(early[s] - pace * total[s]) <= longest * 1.1 for s in small)
    assert abs(early["small7"] - 3 * pace * total["small7"]) <= longest * 1.5


def test_long_white_space_has_the_tokens_of_the_vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    plain = tokenizers.Tokenizer.from_file(path)
    for text in ("a" + " " * 2_000_000 + "b", "a" + "\n" * 150_000 + "b " + " " * 120_000, " \n" * 60_000 + ".", "a  b \n"):
        assert encode_whole(encoding, text) == plain.encode(text, add_special_tokens=False).ids
