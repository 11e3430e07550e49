"""Find credentials in texts with Spark's own functions.

Known forms are matched by pattern. Strings without a known form are told from
ordinary identifiers by two character Markov models, one of random strings and
one of identifiers: a token is reported if the first explains its characters so
much better than the second. Both are counted from labelled samples.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import materialize


class Kind(NamedTuple):
    name: str
    pattern: str
    group: int  # the part that must be long enough
    least: int


#: Known forms, in the order in which they are listed at equal places.
KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", "AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", "[0-9a-f]+", 0, 24),
]
#: What the Markov models look at.
TOKEN = Kind("random", "[A-Za-z0-9+/_=-]+", 0, 20)
#: Patterns that only long enough runs match, to pass over other texts quickly.
_HINTS = [KINDS[0].pattern, "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}", "[A-Za-z0-9+/_=-]{20}"]

#: Mean gain in log-likelihood for each character from which a token counts as random.
THRESHOLD = 0.7
#: Shorter words are no samples.
LEAST_LETTERS = 4
_CODES = 128


def _characters(text: Column) -> Column:
    """Pairs of neighbouring characters as one number each."""

    def code(i: Column) -> Column:
        return F.ascii(F.substring(text, i, F.lit(1)))

    return F.when(
        F.length(text) > 1, F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: code(i) * _CODES + code(i + 1))
    )


def train(samples: DataFrame) -> list[float]:
    """The gain in log-likelihood of each pair of characters.

    ``samples`` has ``text`` of token characters, ``is_secret`` and ``n``, how often
    the text counts. The result has one number for each pair of ASCII codes,
    whatever the samples' size."""
    pairs = samples.select("is_secret", "n", F.explode(_characters(F.col("text"))).alias("pair"))
    counted = pairs.groupBy("is_secret", "pair").agg(F.sum("n").alias("n")).collect()
    counts = {flag: [0] * _CODES**2 for flag in (True, False)}
    for row in counted:
        counts[row["is_secret"]][row["pair"]] = row["n"]
    chance = {flag: _chances(own) for flag, own in counts.items()}
    return [math.log(random / usual) for random, usual in zip(chance[True], chance[False], strict=True)]


def _chances(counts: list[int], weight: float = 0.1) -> list[float]:
    """The chance of each character after each other. A tenth of it comes from how
    often the follower occurs at all, so that a pair no sample has is rare and not
    impossible, however many samples there are."""
    follower = [sum(counts[second::_CODES]) + 0.5 for second in range(_CODES)]
    share = [n / sum(follower) for n in follower]
    chances = []
    for first in range(_CODES):
        row = counts[first * _CODES : (first + 1) * _CODES]
        own = (1 - weight) / max(1, sum(row)) if any(row) else 0
        chances += [own * n + (weight if own else 1) * s for n, s in zip(row, share, strict=True)]
    return chances


def samples_from(documents: DataFrame) -> DataFrame:
    """Labelled samples from all texts of a corpus.

    Ordinary are its words and numbers that are too short for a secret, as often as
    they occur: as they stand, and joined the way names, constants and paths are.
    Dates, long numbers and ruled lines are ordinary too. Random are digests of the
    different words, written in the alphabets that keys come in."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-z0-9+/_=-]{{{LEAST_LETTERS},}}"), F.lit(0))
    words = documents.select(F.explode(found).alias("word")).where(F.length("word") < TOKEN.least)
    tasks = documents.sparkSession.sparkContext.defaultParallelism
    counted = materialize(words.groupBy("word").agg(F.count("*").alias("n")).repartition(tasks, "word"))

    word, choice = F.col("word"), F.xxhash64("word")
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(choice, F.lit(12_000)).cast("int"))
    rule = F.substring(F.lit("=-_+/"), F.pmod(choice, F.lit(5)).cast("int") + 1, F.lit(1))
    joined = F.array(
        F.concat(F.initcap(word), F.initcap(word)), F.concat_ws("_", F.upper(word), F.upper(word)), F.concat_ws("/", word, word),
        F.date_format(day, "yyyy-MM-dd/yyyy/MM/dd_yyyyMMdd"), F.repeat(rule, F.lit(TOKEN.least)),
        F.abs(choice).cast("string"),
    )
    styles = F.when(word.rlike("^[A-Za-z]+$"), F.concat(F.array(word), joined)).otherwise(F.array(word))
    ordinary = counted.select(F.explode(styles).alias("text"), F.lit(False).alias("is_secret"), "n")

    digest = F.unhex(F.sha2("word", 256))
    coded = F.regexp_replace(F.base64(digest), "=+$", "")
    key = F.get(F.array(F.hex(digest), F.lower(F.hex(digest)), coded, coded, coded), F.pmod(choice, F.lit(5)).cast("int"))
    return ordinary.unionByName(counted.select(key.alias("text"), F.lit(True).alias("is_secret"), F.lit(1).cast("long").alias("n")))


def _pieces(number: int, kind: Kind) -> Column:
    """A kind's matches in a text, each with the lengths that lead to its place.
    The text between matches comes from splitting at them."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = found if kind.group == 0 else F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    matches = F.transform(
        F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("whole"), value.alias("value")),
        lambda m: F.struct(
            F.lit(number).alias("kind"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"),
            (F.length(m["value"]) >= kind.least).alias("valid"),
            F.when(F.lit(kind is TOKEN) & (F.length(m["value"]) >= kind.least), m["value"]).alias("token"),
        ),
    )
    return F.when(F.regexp_like(text, F.lit(_HINTS[number])), matches)


def find_secrets(documents: DataFrame, gain: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Secrets in every document that has any.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns
    ``doc_id`` and ``spans``, an array of ``start, kind, end`` in characters,
    sorted. ``kind`` is the number of a known form, or one more for a token that
    looks random; such a token is left out where it overlaps a known form. A
    document without secrets, also one with a NULL or empty text, has no row.
    """
    kinds = [*KINDS, TOKEN]
    pieces = documents.select("doc_id", F.explode(F.array(*(_pieces(i, k) for i, k in enumerate(kinds)))).alias("of"))
    places = pieces.select("doc_id", F.posexplode("of").alias("position", "m")).select("doc_id", "position", "m.*")
    before = Window.partitionBy("doc_id", "kind").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    table = F.split(F.lit(" ".join(f"{g:.3f}" for g in gain)), " ").cast("array<double>")
    score = F.aggregate(_characters(F.col("token")), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length("token") - 1)
    ends = places.withColumn("random", score).withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before))
    spans = ends.where("valid").where((F.col("kind") < len(KINDS)) | (F.col("random") >= threshold))
    grouped = spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end"))).alias("spans")
    )
    known = F.filter("spans", lambda s: s["kind"] < len(KINDS))

    def apart(s: Column) -> Column:
        return ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))

    return grouped.select("doc_id", F.filter("spans", lambda s: (s["kind"] < len(KINDS)) | apart(s)).alias("spans")).where("size(spans) > 0")


def secret_report(documents: DataFrame) -> DataFrame:
    """One line per document: counts of each known form, a digest of their
    places, and all places as ``kind:start:end``."""
    found = find_secrets(documents, train(samples_from(documents)))
    names = F.array(*(F.lit(k.name) for k in [*KINDS, TOKEN]))

    def line(s: Column) -> Column:
        return F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))

    def count(n: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long")

    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    joined = documents.select("doc_id").join(found, "doc_id", "left").select("doc_id", spans.alias("spans"))
    return joined.select(
        "doc_id",
        *(count(n).alias(f"n_{kind.name}") for n, kind in enumerate(KINDS)),
        F.sha2(F.array_join(F.transform(F.filter("spans", lambda s: s["kind"] < len(KINDS)), line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", line), ",").alias("spans"),
    )


def redact(documents: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret and keep all other columns.

    Overlapping secrets are replaced together."""
    joined = F.expr(
        """aggregate(spans, cast(array() as array<struct<start:bigint, end:bigint>>), (done, s) ->
             if(size(done) > 0 and element_at(done, -1).end >= s.start,
                concat(slice(done, 1, size(done) - 1), array(named_struct(
                  'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
                concat(done, array(named_struct('start', s.start, 'end', s.end)))))"""
    )
    places = found.select(F.col("doc_id"), joined.alias("_places"))
    text, spans = F.col("text"), F.col("_places")
    kept = F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: F.substr(
            text,
            (F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) + 1).cast("int"),
            (F.coalesce(F.get(spans, i)["start"], F.length(text)) - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))).cast("int"),
        ),
    )
    clean = F.when(spans.isNull(), text).otherwise(F.array_join(kept, mark))
    return documents.join(places, "doc_id", "left").withColumn("text", clean).select(documents.columns)
