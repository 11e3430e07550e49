"""Judge URLs by a list of sites and path prefixes.

A listed entry holds for its host, all subdomains, and paths that start with its
own. Each URL is looked up under every key that could be listed: its host and
parent domains, each with the beginnings of its path. A blocked Bloom filter of
the list passes the few possible hits on, and an exact join removes the false
ones, so that neither the list nor the URLs have to fit into a task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 16 bits for each entry up to this size (8 MB). A longer list
#: lets more false hits through to the exact join and changes no result.
MOST_WORDS = 1 << 20
WORDS_IN_BLOCK = 8
PROBES = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _bits(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and masks of each hash's bits, all within one block."""
    bits = hashes.astype(np.uint64)[:, None] >> np.arange(0, 9 * PROBES, 9, dtype=np.uint64) & np.uint64(511)
    block = (hashes.view(np.uint64) >> np.uint64(40)) % np.uint64(words // WORDS_IN_BLOCK)
    return (block[:, None] * np.uint64(WORDS_IN_BLOCK) + (bits >> np.uint64(6))).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))


def _fill(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, mask = _bits(batch.column(0).to_numpy(zero_copy_only=False), words)
            yield pa.RecordBatch.from_arrays([pa.array(at.ravel()), pa.array(mask.ravel().view(np.int64))], ["word", "mask"])

    return run


def bloom_filter(hashes: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of one column of 64-bit hashes, built in Spark."""
    words = WORDS_IN_BLOCK
    while words < MOST_WORDS and words * 4 < hashes.count():
        words *= 2
    filled = hashes.mapInArrow(_fill(words), "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask"))
    content = np.zeros(words, dtype=np.int64)
    for row in filled.toLocalIterator():
        content[row["word"]] = row["mask"]
    return content.view(np.uint64)


def _possible(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = shared.value
        for batch in batches:
            keys, hashes = batch.column(1), batch.column(2)
            owner = np.repeat(np.arange(len(batch)), np.diff(keys.offsets.to_numpy()))
            at, mask = _bits(hashes.flatten().to_numpy(), len(content))
            hit = np.flatnonzero((content[at] & mask == mask).all(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[hit])), keys.flatten().take(pa.array(hit))], ["id", "key"])

    return run


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest listed entry that fits each URL.

    Takes ``id`` (unique) and ``url``, and rules of ``host`` (lower case),
    ``path`` and ``verdict``; other columns are ignored. Returns ``id, host,
    path, rule, verdict``. A URL that no entry fits, also a NULL or malformed
    one, has a NULL rule and the ``default`` verdict. Of entries as long as each
    other the one with the longer host wins; a repeated entry counts once, with
    its alphabetically last verdict.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("key"), "host").agg(F.max("verdict").alias("verdict"))
    listed = listed.groupBy("key").agg(F.max_by("verdict", F.length("host")).alias("verdict"), F.max(F.length("host")).alias("host_length"))
    # Distinct lengths only: as many as the longest host or path at most.
    labels = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    host, path = url_parts(F.col("url"))
    parted = urls.select("id", host.alias("host"), path.alias("path"))
    names = F.split("host", r"\.")
    hosts = F.transform(
        F.filter(F.array(*map(F.lit, sorted(labels))).cast("array<int>"), lambda n: n <= F.size(names)),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    beginnings = F.transform(
        F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(beginnings, lambda b: F.concat(h, b))))
    content = bloom_filter(listed.select(F.xxhash64("key").alias("hash")))
    probes = parted.where("host <> ''").select("id", keys.alias("keys"))
    possible = probes.select("id", "keys", F.transform("keys", lambda key: F.xxhash64(key)).alias("hashes")).mapInArrow(
        _possible(urls.sparkSession.sparkContext.broadcast(content)), f"id {dict(urls.dtypes)['id']}, key string"
    )
    best = possible.join(listed, "key").groupBy("id").agg(
        F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "host_length")).alias("best")
    )
    return parted.join(best, "id", "left").select(
        "id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


#: Sites and sections of the crawl that are wanted or not.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: The same verdicts by comparing every page with every rule.
URL_VERDICTS_SQL = """
with rules(rule_host, rule_path, verdict) as (values
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
rest as (select page_id, case when instr(url, '://') > 0 then substr(url, instr(url, '://') + 3) else '' end as r from pages),
parts as (
    select page_id, lower(regexp_extract(r, '^[^/?#]*')) as host, regexp_extract(r, '^[^/?#]*([^?#]*)', 1) as path from rest),
best as (
    select page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule,
           arg_max(verdict, length(rule_host || rule_path)) as verdict
    from parts join rules on (host = rule_host or ends_with(host, '.' || rule_host)) and starts_with(path, rule_path)
    group by page_id)
select page_id, host, path, rule, coalesce(best.verdict, 'allow') as verdict from parts left join best using (page_id)
"""
