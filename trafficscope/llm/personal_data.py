"""Finds personal data in text with Spark SQL expressions alone.

Strict patterns with their checks (address parts, check digits, lengths) give
the certain spans.  Looser generators propose further ones, such as phone
numbers without a country code or spelled-out mail addresses.  Some of these
fail a check, such as a card's check digit, and are dropped.  Boosted trees
judge the others by their format and the text before them.  They learn what
is right from certain spans rewritten in loose formats, and what is wrong from
the proposals that fail their check; a threshold for each kind keeps wrong
proposals rare.  The trees become one SQL
expression, so every text is judged in its own row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Share of wrong proposals that may pass a kind's threshold.
WRONG_SHARE = 0.01

# Possessive quantifiers and the look-behinds keep every pattern linear in long runs of the same characters.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

_LOOSE_EMAIL = r"(?<![^\s@])[^\s@(\[]++\x20?(?:@|\(at\)|\[at\])\x20?[^\s@]++"
_LOOSE_NUMBER = r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"

_AT = r"\x20?(?:@|\(at\)|\[at\])\x20?"
_DATE = r"^(?:19|20)[0-9]{2}([-.\x20]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?![0-9])"
_COUNTRY_CODE = r"^\+(?:1|[0-9]{1,3}(?![0-9]))[\x20.-]*"

_BEFORE = 24
_RUN = 256
_CONTEXTS = {"call": r"(?i)(?:call|phone|tel|fax|mobile|dial)", "mail": r"(?i)(?:mail|contact|write)",
             "pay": r"(?i)(?:card|visa|credit|account|pay)", "count": r"(?i)(?:no\.|id|ref|version|total|page)"}

FEATURES = ("size", "digits", "dots", "hyphens", "spaces", "brackets", "letters", "zero_first", "kind_code",
            *_CONTEXTS)

_SPAN = "struct<start: int, end: int, value: string, before: string>"


def _matches(text: Column, pattern: str) -> Column:
    """Start, end, value and preceding text of every match, leftmost first, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.zip_with(values, F.slice(F.split(text, pattern, -1), 1, F.size(values)), lambda value, gap: F.struct(
        value.alias("value"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(_BEFORE)).alias("before")))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.char_length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"),
                        match["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # Each step copies the spans before it, so they are gathered in short runs that are joined at the end.
    def add_run(done: Column, run: Column) -> Column:
        found = F.aggregate(run, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        return _with(found, lambda f: F.struct(f["at"].alias("at"), F.concat(done["runs"], F.array(f["spans"])).alias("runs")))

    runs = _with(gaps, lambda g: F.transform(F.sequence(F.lit(1), F.greatest(F.size(g), F.lit(1)), F.lit(_RUN)),
                                             lambda first: F.slice(g, first, _RUN)))
    no_runs = F.array().cast(f"array<array<{_SPAN}>>")
    found = F.aggregate(runs, F.struct(F.lit(0).alias("at"), no_runs.alias("runs")), add_run,
                        lambda done: F.flatten(done["runs"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _of_kind(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        s["before"].alias("before")))


def _certain(text: Column) -> Column:
    """Spans of the strict patterns that pass their checks."""
    length = lambda s: F.char_length(_digits(s["value"]))
    return F.concat(
        _of_kind("email", _matches(text, _EMAIL)),
        _of_kind("ip", F.filter(_matches(text, _IP), lambda s: s["value"].rlike(_IP_PARTS))),
        _of_kind("card", F.filter(_matches(text, _CARD),
                                  lambda s: length(s).between(14, 19) & F.call_function("luhn_check", _digits(s["value"])))),
        _of_kind("phone", F.filter(_matches(text, _PHONE), lambda s: length(s).between(10, 15))))


def _proposed(text: Column) -> Column:
    """Spans of the loose generators."""
    numbers = _matches(text, _LOOSE_NUMBER)
    length = lambda s: F.char_length(_digits(s["value"]))
    return F.concat(_of_kind("email", _matches(text, _LOOSE_EMAIL)),
                    _of_kind("phone", F.filter(numbers, lambda s: length(s) < 13)),
                    _of_kind("card", F.filter(numbers, lambda s: length(s).between(13, 19))))


def _fails(span: Column) -> Column:
    """Whether a proposed span cannot be what it was proposed as.

    Mail addresses need a host with a dot, cards a right check digit.  Phone
    numbers are no dates, no undivided numbers of under ten digits, and do not
    have ten digits of which the first is a 1, which starts no area code.
    """
    value, digits = span["value"], _digits(span["value"])
    no_phone = (value.rlike(_DATE) | value.rlike("^[0-9]{1,9}$")
                | ((F.char_length(digits) == 10) & digits.startswith("1")))
    return (F.when(span["kind"] == "email", ~F.regexp_replace(value, _AT, "@").rlike(r"@[^\s@.]+(?:\.[^\s@.]+)+"))
            .when(span["kind"] == "card", ~F.call_function("luhn_check", digits)).otherwise(no_phone))


def _rewritten(spans: Column) -> Column:
    """Certain spans in the formats that only the loose generators find."""
    def formats(span: Column) -> Column:
        value = span["value"]
        groups = [F.regexp_replace(_digits(value), "([0-9]{4})(?=[0-9])", f"$1{gap}") for gap in (".", "  ")]
        return (F.when(span["kind"] == "email", F.array(*(F.regexp_replace(value, "@", at)
                                                          for at in ("(at)", " (at) ", "[at]", " @ "))))
                .when(span["kind"] == "phone", F.array(F.regexp_replace(value, r"^\+", ""),
                                                       F.regexp_replace(value, _COUNTRY_CODE, "")))
                .when(span["kind"] == "card", F.array(*groups)).otherwise(F.array().cast("array<string>")))

    loose = F.flatten(F.transform(spans, lambda s: F.transform(formats(s), lambda value: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), value.alias("value"),
        s["before"].alias("before")))))
    return F.filter(loose, lambda s: ~_fails(s))


def _features(span: Column) -> dict[str, Column]:
    """What the trees see of a span: its format and the words before it."""
    value = span["value"]
    count = lambda letters: (F.char_length(value) - F.char_length(F.regexp_replace(value, f"[{letters}]", "")))
    kind_code = reduce(lambda other, k: F.when(span["kind"] == KINDS[k], k).otherwise(other), range(3), F.lit(3))
    found = {"size": F.char_length(value), "digits": count("0-9"), "dots": count("."), "hyphens": count("-"),
             "spaces": count(r"\x20"), "brackets": count(r"()\[\]"), "letters": count("A-Za-z"),
             "zero_first": value.startswith("0"), "kind_code": kind_code}
    found |= {name: span["before"].rlike(words) for name, words in _CONTEXTS.items()}
    return {name: column.cast("double") for name, column in found.items()}


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


@dataclass
class SpanModel:
    """Boosted trees as nested tuples (feature, threshold, low side, high side), and a threshold per kind."""

    trees: list[tuple[float, object]]
    thresholds: dict[str, float]


def _grown(node) -> object:
    """A fitted tree's node as nested tuples; a leaf is its value."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _grown(node.leftChild()), _grown(node.rightChild())


def _margin(trees: list[tuple[float, object]], features: dict[str, Column]) -> Column:
    """Weighted sum of the trees' values as one expression."""
    columns = [features[name] for name in FEATURES]

    def value(node: object) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, threshold, low, high = node
        return F.when(columns[feature] <= threshold, value(low)).otherwise(value(high))

    return reduce(lambda a, b: a + b, (F.lit(weight) * value(tree) for weight, tree in trees))


def fit_spans(docs: DataFrame, text: str = "text") -> SpanModel | None:
    """Trees and thresholds from all example spans; None if there is no right one.

    Spans that look alike to the trees are counted, and fitted as one row with that weight.
    A kind without right examples gets no proposals; without wrong ones, all
    proposals that pass their check are taken.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    likely = docs.where(body.rlike(r"[0-9](?:[\x20().-]{0,2}[0-9]){6}") | body.rlike(r"@|[(\[]at[)\]]"))
    labelled = lambda spans, label: F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(label).alias("label")))
    wrong = F.filter(F.col("proposed"), lambda s: _fails(s) & _apart(s, F.col("certain")))
    spans = (likely.select(_certain(body).alias("certain"), _proposed(body).alias("proposed"))
             .select(F.explode(F.concat(labelled(_rewritten(F.col("certain")), 1.0), labelled(wrong, 0.0))).alias("e"))
             .select("e.*"))
    rows = (spans.select("label", F.col("span.kind").alias("kind"),
                         *(c.alias(n) for n, c in _features(F.col("span")).items()))
            .groupBy("label", "kind", *FEATURES).agg(F.count("*").alias("spans"))
            # Few rows, over which the trees run hundreds of short jobs.
            .coalesce(8).cache())
    labels = {(r["kind"], r["label"]) for r in rows.select("kind", "label").distinct().collect()}
    thresholds = {kind: 0.0 if (kind, 1.0) in labels else float("inf") for kind in KINDS}
    if len({label for _, label in labels}) < 2:
        rows.unpersist()
        return SpanModel([(1.0, 1.0)], thresholds) if min(thresholds.values()) == 0 else None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    fitted = GBTClassifier(maxIter=12, maxDepth=4, seed=1, weightCol="spans").fit(vectors)
    trees = [(float(weight), _grown(tree._java_obj.rootNode()))
             for weight, tree in zip(fitted.treeWeights, fitted.trees)]
    scored = rows.select("kind", "label", "spans", _margin(trees, {n: F.col(n) for n in FEATURES}).alias("margin"))
    high = scored.where("label = 0").groupBy("kind").agg(
        F.expr(f"percentile(margin, {1 - WRONG_SHARE}, spans)").alias("margin")).collect()
    rows.unpersist()
    return SpanModel(trees, thresholds | {r["kind"]: max(r["margin"], thresholds[r["kind"]]) for r in high})


def find_personal_data(docs: DataFrame, model: SpanModel | None, text: str = "text",
                       output: str = "personal_data") -> DataFrame:
    """`docs` with the spans of personal data in the whole text.

    `output` is an array of structs (start, rank, end, kind, certain) ordered
    by start and kind; positions are code points, ends exclusive.  Spans of
    one kind from the strict patterns never overlap; those that the model
    adds (`certain` false) overlap none of them.  Null and empty texts have
    no spans; every row stays; an existing column named `output` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rank = lambda kind: reduce(lambda other, k: F.when(kind == KINDS[k], k).otherwise(other), range(3), F.lit(3))
    as_result = lambda spans, certain: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.lit(certain).alias("certain")))
    found = docs.withColumn("_certain", _certain(body))
    spans = as_result(F.col("_certain"), True)
    if model:
        least = lambda kind: reduce(lambda other, k: F.when(kind == k, model.thresholds[k]).otherwise(other), KINDS,
                                    F.lit(0.0))
        found = found.withColumn("_proposed", F.filter(_proposed(body), lambda s: ~_fails(s) & _apart(s, F.col("_certain"))))
        chosen = F.filter(F.col("_proposed"), lambda s: _margin(model.trees, _features(s)) > least(s["kind"]))
        spans = F.concat(spans, as_result(chosen, False))
    return found.withColumn(output, F.array_sort(spans)).drop("_certain", "_proposed")
