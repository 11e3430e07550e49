"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of five-word shingles. Minima of the set under many
hash functions give band keys, which bring likely pairs together, and packed
signatures of the minima's low bits, from which the similarity of a pair is
estimated by counting bits. Pairs that may reach the threshold are confirmed on
their full shingle sets.

A group of copies is never expanded into its pairs: texts with equal sets are
one class; the classes that share a band key with a central member are compared
inside one task, or one task for each two blocks of a large group, and only the
links that join two parts of the group leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches
from rosterkit.operators.components import connected_components
from rosterkit.llm.shingles import mix, shingle_set
from rosterkit.session import materialize

#: 40 bands of 4 minima miss a pair of similarity 0.75 once in four million times.
BANDS = 40
ROWS = 4
#: Estimates this far under the threshold are still confirmed, so that they lose fewer pairs than the bands.
MARGIN = 0.2
BLOCK = 1000

_FACTORS = np.random.default_rng(7).integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * 2 + 1
_FACTORS = _FACTORS.astype(np.uint32)
_LANES = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    low = shingles.astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at : at + 1024] * _FACTORS).min(axis=1), out=least)
    return least


def signature(least: np.ndarray) -> bytes:
    """The low four bits of each minimum, packed two to a byte."""
    bits = (least & 15).astype(np.uint8)
    return (bits[0::2] | (bits[1::2] << 4)).tobytes()


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for the share of
    four-bit values that agree by chance."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & _LANES).sum(axis=1)
    return 1 - unequal / (BANDS * ROWS) / (15 / 16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        n, digest, bands = [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text)
            n.append(len(shingles))
            if not len(shingles):
                digest.append(None)
                bands.append(None)
                continue
            # Two sums of differently mixed values stand for the whole set.
            digest.append(np.array([shingles.sum(), mix(shingles).sum()]).tobytes())
            key = np.arange(BANDS, dtype=np.uint64)
            for row in minima(shingles).reshape(BANDS, ROWS).T:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
            bands.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(n, pa.int64()),
                pa.array(digest, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for one in range(len(batch)):
            shingles = shingle_set(batch.column(1)[one].as_py())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(one, 1),
                    pa.array([signature(minima(shingles))], pa.binary()),
                    pa.array([shingles.tobytes()], pa.large_binary()).cast(pa.binary()),
                ],
                ["member", "signature", "shingles"],
            )


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``(centre, member)``: members that share a band key, under the one among
    them that shares keys with the most others. Two classes with a common key
    always meet under that key's centre."""
    keys = classes.select(F.explode("bands").alias("key"), F.col("doc_id").alias("member"))
    common = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keys.join(common, "key"))
    weight = shared.groupBy("member").agg(F.sum("size").alias("weight"))
    weighed = shared.join(weight, "member")
    centres = weighed.groupBy("key").agg(F.max_by("member", F.struct("weight", -F.col("member"))).alias("centre"))
    return shared.join(centres, "key").select("centre", "member").distinct()


def _blocked(groups: DataFrame, block: int) -> DataFrame:
    """Deal the members of a large group into blocks and name the two blocks
    ``(i, j)`` of each comparison a member takes part in; the centre takes part
    in all, so that members tied to it need no comparison with each other."""
    blocks = groups.groupBy("centre").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.when(
        F.col("member") == F.col("centre"),
        F.flatten(F.transform(every, lambda i: F.transform(F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("i"), j.alias("j"))))),
    ).otherwise(
        F.transform(every, lambda k: F.struct(F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j")))
    )
    return (
        groups.join(blocks, "centre")
        .withColumn("own", own)
        .select("centre", "member", "own", F.explode(pairs).alias("pair"))
        .select("centre", "member", "own", "pair.i", "pair.j")
    )


def group_links(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, block: np.ndarray, centre: int, percent: int) -> list[tuple[int, int]]:
    """Links that join the parts of one group: as many as its members at most.

    The centre is compared with all first. A later pair is skipped if earlier
    links already connect it, if its sizes or its estimate rule it out, or if
    both members lie in one block of a comparison of two.
    """
    sizes = np.array([len(s) for s in sets])
    words, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    part = np.arange(len(ids))
    present = np.zeros(len(words), dtype=bool)
    two = len(np.unique(np.delete(block, centre))) > 1
    links = []
    for x in (centre, *(i for i in range(len(ids)) if i != centre)):
        other = part != part[x]
        if x != centre:
            other[: x + 1] = False
            if two:
                other &= block != block[x]
        other &= (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x]))
        near = np.flatnonzero(other)
        if len(near):
            near = near[estimate(signatures[x], signatures[near]) >= percent / 100 - MARGIN]
        if not len(near):
            continue
        own = flat[ends[x] - sizes[x] : ends[x]]
        present[own] = True
        for y in near:
            if part[y] == part[x]:
                continue
            both = np.count_nonzero(present[flat[ends[y] - sizes[y] : ends[y]]])
            if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                links.append((int(ids[x]), int(ids[y])))
                part[part == part[y]] = part[x]
        present[own] = False
    return links


def _link(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("member").reset_index(drop=True)
        ids = group["member"].to_numpy()
        links = group_links(
            ids,
            [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]],
            np.frombuffer(b"".join(group["signature"]), dtype=np.uint64).reshape(len(ids), -1),
            group["own"].to_numpy(),
            int(np.flatnonzero(ids == group["centre"].iat[0])[0]),
            percent,
        )
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(documents: DataFrame, percent: int = 75, block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Takes ``doc_id`` (unique, not NULL) and ``text``; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id, kept``: component_id is the
    smallest doc_id reachable over links of sufficient similarity, and kept
    marks that document. A text of fewer than five words is one shingle; a text
    without words, an empty or a NULL text has none and is linked with nothing.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, bands array<long>"))
    first = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = materialize(first)
    groups = materialize(_blocked(_candidate_groups(classes.select(F.col("class_id").alias("doc_id"), "bands")), block))
    needed = materialize(groups.select(F.col("member").alias("doc_id")).distinct())
    sets = texts.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "member long, signature binary, shingles binary")
    links = groups.join(sets, "member").groupBy("centre", "i", "j").applyInPandas(_link(percent), "a long, b long")
    roots = connected_components(materialize(links)).withColumnRenamed("id", "class_id")
    classed = classes.select("digest", "class_id").join(roots, "class_id", "left").select(
        "digest", F.coalesce("component_id", "class_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classed, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
