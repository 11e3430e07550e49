"""Find personal data in texts with Spark's own functions.

Usual forms of addresses and numbers are matched by pattern. Generators with a
high recall also propose what only resembles them, such as "jo (at) mail.example"
or a telephone number without its country; proposals may overlap. Gradient-boosted
trees judge each by its format and the words before it, and thresholds calibrated
on documents that the trees haven't seen select those to redact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import materialize


class Form(NamedTuple):
    name: str
    pattern: str
    hint: str  # quickly passes over texts without the form


_MAIL = "A-Za-z0-9._%+-"
#: Usual forms, in the order in which they are listed at equal places. Loops never
#: give back what they took, so that long runs need neither a deep stack nor a second look.
FORMS = [
    Form("email", rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]"),
    Form("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    Form("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}"),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
]
_AT, _DOT = r"(?:\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20?@\x20?)", r"(?:\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\.)"
#: Generators of proposals: numbers with and without spaces, and written-out addresses.
GENERATORS = [
    Form("number", r"[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9])++", r"[0-9](?:[\x20()./-]{0,3}[0-9]){6}"),
    Form("digits", r"[0-9](?:[./-]?+[0-9])++", r"[0-9](?:[./-]?[0-9]){6}"),
    Form("address", rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++", r"@|[(\[]\x20?at\x20?[)\]]"),
]
#: Words that announce a number or an address.
CUES = (
    "call card cell contact correo courriel email e-mail fax karte kontakt mail mobile phone tarjeta tel telefon teléfono telephone "
    "téléphone visa whatsapp write"
)
#: Of the proposals that are selected, about this share is personal data.
PRECISION = 0.99
FEATURES = ["generator", "digits", "parts", "last_part", "shape", "checksum", "dated", "cue"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    size = F.length(digits)

    def part(i: Column) -> Column:
        double = F.substring(digits, i, F.lit(1)).cast("int") * (1 + (size - i) % 2)
        return F.when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.transform(F.sequence(F.lit(1), size), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(form: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if form == "ip":
        return F.regexp_like(value, F.lit(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}\z"))
    if form == "card":
        return F.when(size.between(12, 19), _passes_luhn(_digits(value))).otherwise(False)
    return size.between(9, 15) if form == "phone" else F.lit(True)


def _features(generator: Column, value: Column, before: Column) -> list[Column]:
    """Small whole numbers, so that few different rows of them exist."""
    digits, parts = _digits(value), F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    size = F.length(digits)
    columns = [
        generator,
        F.least(size, F.lit(20)),
        F.least(F.size(parts), F.lit(6)),
        F.least(F.length(F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit(""))), F.lit(8)),
        F.when(value.startswith("+"), 2).when(value.startswith("("), 1).when(F.regexp_like(value, F.lit(r"[A-Za-z]{2}\z")), 3).otherwise(0),
        F.when(size.between(12, 19), _passes_luhn(digits).cast("int")).otherwise(0),
        F.regexp_like(value, F.lit(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)")).cast("int"),
        F.array_contains(F.split(F.lit(CUES), " "), F.lower(F.regexp_extract(before, r"([\p{L}-]+)[^\p{L}]*\z", 1))).cast("int"),
    ]
    return [column.cast("int").alias(name) for column, name in zip(columns, FEATURES, strict=True)]


def _pieces(number: int, form: Form) -> Column:
    """A form's matches in a text, each with the lengths that lead to its place."""
    text, usual = F.col("text"), number < len(FORMS)
    found = F.arrays_zip(F.split(text, form.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("value"))

    def piece(m: Column) -> Column:
        value = m["value"]
        # Only what a form or a judge accepts is worth keeping.
        held = _valid(form.name, value) if usual else (F.length(value) < 100) & ((F.length(_digits(value)) >= 7) | F.lit(form.name == "address"))
        return F.struct(
            F.lit(number).alias("kind"),
            (F.length(m["gap"]) + F.coalesce(F.length(value), F.lit(0))).alias("step"),
            F.length(value).alias("size"),
            F.when(held, value).alias("value"),
            F.when(held, F.right(m["gap"], F.lit(24))).alias("before"),
        )

    return F.when(F.regexp_like(text, F.lit(form.hint)), F.transform(found, piece))


def _matches(documents: DataFrame) -> DataFrame:
    """``doc_id, version, kind, value, before, start, end`` and features of all
    forms and proposals. Rows that share an id are told apart by their text."""
    forms = F.array(*(_pieces(i, form) for i, form in enumerate([*FORMS, *GENERATORS])))
    row = documents.select("doc_id", F.xxhash64("text").alias("version"), F.explode(forms).alias("of"))
    places = row.select("doc_id", "version", F.posexplode("of").alias("position", "m")).select("doc_id", "version", "position", "m.*")
    order = Window.partitionBy("doc_id", "version", "kind").orderBy("position")
    repeated = F.coalesce(F.lag("position").over(order) == F.col("position"), F.lit(False))
    once = places.withColumn("repeated", repeated)
    end = F.sum(F.when(F.col("repeated"), 0).otherwise(F.col("step"))).over(order)
    ends = once.withColumn("end", end).where("value IS NOT NULL AND NOT repeated")
    judged = _features(F.col("kind") - len(FORMS), F.col("value"), F.col("before"))
    return ends.select("doc_id", "version", "kind", "value", "before", (F.col("end") - F.col("size")).alias("start"), "end", *judged)


def labelled_samples(matches: DataFrame) -> DataFrame:
    """Samples for the trees from the corpus itself: ``doc_id, personal`` and features.

    Usual forms written in other ways, after the words that really precede them,
    are personal. Proposals in documents without any usual form aren't, and
    neither are dates, amounts and prices made from the places of matches."""
    kind, value = F.col("kind"), F.col("value")
    digits = _digits(value)
    tail = [F.substring(digits, F.length(digits) - 9, F.lit(3)), F.substring(digits, F.length(digits) - 6, F.lit(3)), F.right(digits, F.lit(4))]
    fours = F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1/")
    ways = (
        F.when(kind == 0, F.array(*(F.regexp_replace(F.replace(value, F.lit("@"), F.lit(at)), r"\.(?=[^.]*\z)", dot) for at, dot in ((" (at) ", " (dot) "), ("[at]", "."), (" @ ", ".")))))
        .when(kind == 2, F.array(fours, F.replace(fours, F.lit("/"), F.lit("."))))
        .when(kind == 3, F.array(F.concat(F.lit("("), tail[0], F.lit(") "), tail[1], F.lit("-"), tail[2]), *(F.concat_ws(s, *tail) for s in ".- /")))
    )
    told = matches.where(kind < len(FORMS)).select("doc_id", kind, F.explode(ways).alias("value"), "before")
    told = told.select("doc_id", F.lit(True).alias("personal"), *_features(F.when(kind == 0, 2).otherwise(F.when(F.contains("value", F.lit(" ")), 0).otherwise(1)), value, F.col("before")))

    usual = F.max(kind < len(FORMS)).over(Window.partitionBy("doc_id", "version"))
    other = matches.withColumn("usual", usual).where(~F.col("usual"))
    other = other.select("doc_id", F.lit(False).alias("personal"), *FEATURES)

    chance = F.crc32(F.concat_ws(":", value, "start").cast("binary"))
    day = F.date_add(F.lit("1990-01-01").cast("date"), (chance % 15000).cast("int"))
    plain = F.array(
        F.date_format(day, "yyyy-MM-dd"), F.date_format(day, "dd.MM.yyyy"), F.date_format(day, "dd/MM/yyyy 10:30"), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 12")),
        chance.cast("string"), F.concat(chance.cast("string"), F.lpad((chance % 997).cast("string"), 3, "0")), F.concat(F.lit("1"), F.lpad(chance.cast("string"), 15, "0")),
        F.translate(F.format_number(chance, 0), ",", "."), F.concat_ws("-", F.year(day), F.year(day) + 3), F.concat_ws(".", chance % 40, chance % 7, chance % 1000, chance % 10000),
    )
    prices = F.array(*(F.concat(chance % 50, F.lit(at), chance % 90, F.lit(end)) for at, end in ((" @ ", ".50"), ("@", ".99"))))
    made = matches.where(kind < len(FORMS)).select("doc_id", F.explode(F.concat(plain, prices)).alias("value"))
    generator = F.when(F.contains("value", F.lit("@")), 2).when(F.contains("value", F.lit(" ")), 0).otherwise(1)
    made = made.select("doc_id", F.lit(False).alias("personal"), *_features(generator, value, F.lit("")))
    return told.unionByName(other).unionByName(made)


class Tree(NamedTuple):
    """A question and what follows: a tree or a score for each answer."""

    feature: int
    most: int
    below: Tree | float
    above: Tree | float


def _value(tree: Tree | float, row: Sequence[int]) -> float:
    while isinstance(tree, Tree):
        tree = tree.below if row[tree.feature] <= tree.most else tree.above
    return tree


def _grow(rows: list[tuple], depth: int) -> Tree | float:
    """A regression tree over rows of (features, gradient, curvature)."""
    gradient, curvature = sum(r[1] for r in rows), sum(r[2] for r in rows)

    def gain(g: float, h: float) -> float:
        return g * g / (h + 1)

    best = (gain(gradient, curvature) + 1e-6, None)
    for feature in range(len(FEATURES)) if depth else ():
        sums: dict[int, list[float]] = {}
        for row, g, h in rows:
            own = sums.setdefault(row[feature], [0.0, 0.0])
            own[0] += g
            own[1] += h
        g = h = 0.0
        for value in sorted(sums)[:-1]:
            g, h = g + sums[value][0], h + sums[value][1]
            best = max(best, (gain(g, h) + gain(gradient - g, curvature - h), (feature, value)), key=lambda b: b[0])
    if best[1] is None:
        return 0.3 * gradient / (curvature + 1)
    feature, value = best[1]
    return Tree(feature, value, _grow([r for r in rows if r[0][feature] <= value], depth - 1), _grow([r for r in rows if r[0][feature] > value], depth - 1))


def boost(counts: dict[tuple, tuple[float, float]], rounds: int = 30, depth: int = 3) -> list[Tree | float]:
    """Trees whose sum is the log-odds of being personal, from how often each row
    of features is (not personal, personal)."""
    score, trees = dict.fromkeys(counts, 0.0), []
    for _ in range(rounds):
        rows = []
        for row, (no, yes) in counts.items():
            p = 1 / (1 + math.exp(-score[row]))
            rows.append((row, yes * (1 - p) - no * p, (no + yes) * p * (1 - p)))
        trees.append(_grow(rows, depth))
        score = {row: s + _value(trees[-1], row) for row, s in score.items()}
    return trees


class Judge(NamedTuple):
    trees: list[Tree | float]
    thresholds: list[float]  # the least score of each generator's proposals that counts


def train(samples: DataFrame, precision: float = PRECISION) -> Judge:
    """Fit trees to three quarters of the documents and calibrate on the others.

    What reaches the driver is a row for each combination of the features' few
    values, however many samples there are. Without samples of both kinds no
    proposal of a generator counts."""
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0
    totals = samples.groupBy(unseen.alias("unseen"), *FEATURES).agg(F.count_if(~F.col("personal")).alias("no"), F.count_if("personal").alias("yes")).collect()
    rows = [(r["unseen"], tuple(r[f] for f in FEATURES), (r["no"], r["yes"])) for r in totals]
    trees = boost({row: n for held, row, n in rows if not held})
    thresholds = []
    for generator in range(len(GENERATORS)):
        held = sorted(((sum(_value(t, row) for t in trees), n) for unseen, row, n in rows if unseen and row[0] == generator), reverse=True)
        least, no, yes = math.inf, 0, 0
        for k, (score, n) in enumerate(held):
            no, yes = no + n[0], yes + n[1]
            last = k + 1 == len(held) or held[k + 1][0] < score
            if last and yes >= precision * (no + yes) and score > 0:
                least = score - 1e-9  # sums may differ in the last digits
        thresholds.append(least)
    return Judge(trees, thresholds)


def _score(tree: Tree | float) -> Column:
    if not isinstance(tree, Tree):
        return F.lit(float(tree))
    return F.when(F.col(FEATURES[tree.feature]) <= tree.most, _score(tree.below)).otherwise(_score(tree.above))


def _select(matches: DataFrame, judge: Judge) -> DataFrame:
    """Usual forms, and of the proposals that touch none of them and count, the
    best of each run that overlaps."""
    usual = F.col("kind") < len(FORMS)
    row = ["doc_id", "version"]
    before, after = Window.partitionBy(*row).orderBy("start"), Window.partitionBy(*row).orderBy(F.desc("start"))
    touches = (F.coalesce(F.max(F.when(usual, F.col("end"))).over(before), F.lit(0)) > F.col("start")) | F.coalesce(
        F.min(F.when(usual, F.col("start"))).over(after) < F.col("end"), F.lit(False)
    )
    free = matches.withColumn("touches", touches)
    score = sum((_score(tree) for tree in judge.trees), F.lit(0.0))
    counted = free.where(~usual & ~F.col("touches")).withColumn("score", score).where(F.col("score") >= F.get(F.array(*map(F.lit, judge.thresholds)), F.col("generator")))
    places = Window.partitionBy(*row).orderBy("start", "end", "kind")
    reach = F.max("end").over(places.rowsBetween(Window.unboundedPreceding, -1))
    runs = counted.withColumn("opens", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int")).withColumn("run", F.sum("opens").over(places))
    best = Window.partitionBy(*row, "run").orderBy(F.desc("score"), F.col("start") - F.col("end"), "start", "kind")
    chosen = runs.withColumn("place", F.row_number().over(best)).where("place = 1")
    names = [*row, "start", "kind", "end"]
    return matches.where(usual).select(names).unionByName(chosen.select(names))


def find_personal_data(documents: DataFrame, judge: Judge | None = None) -> DataFrame:
    """Personal data in every document that has any.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``version`` (a hash of the text) and ``spans``, an array of ``start, kind, end``
    in characters, sorted. ``kind`` is the number of a usual form, or that of a
    generator after these. Without a ``judge`` one is trained on the documents.
    Rows without personal data, also those with a NULL or empty text, have no row
    here; repeated rows have one together. Long texts are matched whole.
    """
    matches = materialize(_matches(documents))
    found = _select(matches, judge or train(labelled_samples(matches)))
    return found.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One line per document: counts of each usual form, a digest of their
    places, and all places as ``kind:start:end``."""
    found = find_personal_data(documents).withColumnRenamed("doc_id", "found_id")
    rows = documents.select("doc_id", F.xxhash64("text").alias("row_version"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("row_version") == F.col("version"))
    names = F.array(*(F.lit(form.name) for form in [*FORMS, *GENERATORS]))

    def lines(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(n: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long")

    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    joined = rows.join(found, same, "left").select("doc_id", spans.alias("spans"))
    return joined.select(
        "doc_id",
        *(count(n).alias(f"n_{form.name}") for n, form in enumerate(FORMS)),
        F.sha2(lines(F.filter("spans", lambda s: s["kind"] < len(FORMS))), 256).alias("base_sha256"),
        lines(F.col("spans")).alias("spans"),
    )
