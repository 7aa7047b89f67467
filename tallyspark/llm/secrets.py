"""Find credentials in texts: known formats, and long strings that test as random. Spark expressions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import stage
from tallyspark.sources.tables import read_table

#: Known formats, in their order at equal positions: kind, pattern, group to measure, characters it needs.
KNOWN_FORMATS = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = [*(name for name, *_ in KNOWN_FORMATS), "random"]

#: Encodings of random strings, narrowest first: pattern, signs in the alphabet, share of running text's signs it holds.
ENCODINGS = (
    (r"^[0-9]+$", 10, 0.05),
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.25),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 36, 1.0),
    (r"", 64, 1.0),
)
_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
_TEXT_REPEAT = 0.066  # chance that two letters of running text are equal
_SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"


def _matches(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, left to right, placed by the lengths of the matches and of the gaps between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(found.alias("match"), measured.alias("measured"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["gap"])
        stop = first + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), part["match"].alias("value"))
        kept = F.when(F.length(part["measured"]) >= least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(stop.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(F.array().cast(_SPANS))


def _normal_below(z: Column) -> Column:
    """Approximate probability that a standard normal value lies below ``z``."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), -1.5976 * z - 0.070565 * z * z * z)))


def _total(values: str | Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + term(x).cast("double"))


def score_randomness(strings: DataFrame) -> DataFrame:
    """Run the test battery on the strings in column ``value``.

    The encoding is the narrowest alphabet that holds the string. Adds
    standard scores that stay near 0 for random strings: ``uniform``
    (chi-squared over the alphabet), ``runs`` (turns between the upper and
    lower signs) and ``serial`` (correlation of neighbours). ``p_text`` is the
    probability that running text of the same length uses its signs as evenly
    and stays within the alphabet; it falls with the length.
    """

    def of_encoding(at: int) -> Column:
        *narrow, widest = ENCODINGS
        return reduce(lambda rest, e: F.when(F.col("value").rlike(e[0]), F.lit(e[at])).otherwise(rest), reversed(narrow), F.lit(widest[at]))

    n, k = F.length("value").cast("double"), F.col("signs")
    rows = strings.withColumns({"signs": of_encoding(1).cast("double"), "share": of_encoding(2), "codes": F.transform(F.split("value", ""), F.ascii)})
    ranks = F.array_sort(F.array_distinct("codes"))
    squares = _total(F.array_distinct("codes"), lambda sign: F.pow(F.size(F.filter("codes", lambda x: x == sign)), F.lit(2)))
    rows = rows.withColumns({"chi": squares * k / n - n, "places": F.transform("codes", lambda c: F.array_position(ranks, c))})
    rows = rows.withColumn("middle", _total("places", lambda x: x) / n)
    rows = rows.withColumn("off", F.transform("places", lambda x: x - F.col("middle")))
    neighbours = F.zip_with(F.expr("slice(off, 1, size(off) - 1)"), F.expr("slice(off, 2, size(off))"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    rows = rows.withColumns({"neighbours": neighbours, "upper": _total("off", lambda x: x > 0), "spread": _total("off", lambda x: x * x)})

    turns = _total("neighbours", lambda p: (p["a"] > 0) != (p["b"] > 0)) + 1
    expected = 2 * F.col("upper") * (n - F.col("upper")) / n + 1
    runs_spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-6)))
    together = _total("neighbours", lambda p: p["a"] * p["b"]) / F.greatest("spread", F.lit(1e-6))
    uneven = n * F.greatest(_TEXT_REPEAT * k - 1, F.lit(0.0))
    like_text = (F.col("chi") - (k - 1) - uneven) / F.sqrt(2 * (k - 1) + 4 * uneven)
    return rows.select(
        "value",
        ((F.col("chi") - (k - 1)) / F.sqrt(2 * (k - 1))).alias("uniform"),
        ((turns - expected) / runs_spread).alias("runs"),
        (together * F.sqrt(n)).alias("serial"),
        (F.when(uneven > 0, _normal_below(like_text)).otherwise(1.0) * F.pow("share", n)).alias("p_text"),
    )


def random_strings(strings: DataFrame, false_share: float = 0.01, most_score: float = 3.5) -> DataFrame:
    """Those of the distinct strings in column ``value`` that pass as random.

    All three scores must stay below ``most_score``. The Benjamini-Hochberg
    rule then keeps the strings least like running text, so that about
    ``false_share`` of the kept ones are expected to be text. It works within
    classes of length, since many short words must not decide about long keys,
    and on counts by probability step, so no task ranks all strings.
    """
    score = F.greatest(F.abs("runs"), F.abs("serial"), "uniform")
    step = F.floor(-4 * F.log2(F.greatest("p_text", F.lit(1e-60))))
    tested = score_randomness(strings).select(
        "value", (score <= most_score).alias("even"), step.alias("step"), F.floor(F.log2(F.length("value"))).alias("length_class")
    )
    tested = stage(tested, "secrets")
    counts = tested.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    within = Window.partitionBy("length_class")
    reached, all_strings = F.sum("n").over(within.orderBy(F.desc("step"))), F.sum("n").over(within)
    passing = counts.withColumn("passes", F.pow(F.lit(2.0), -F.col("step") / 4) <= false_share * reached / all_strings)
    lowest = passing.filter("passes").groupBy("length_class").agg(F.min("step").alias("lowest_step"))
    return tested.filter("even").join(lowest, "length_class").filter("step >= lowest_step").select("value")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns one row per document: ``doc_id`` and ``spans``, an array of
    ``start`` and ``stop`` (code points, ``stop`` exclusive), ``kind`` (a
    position in ``KINDS``) and ``value``, by start. Known formats are always
    reported; strings of another form are added when they pass as random. A
    null or empty text has no spans. Every row is scanned for itself, whatever
    its id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*(_matches(text, kind, pattern, group, least) for kind, (_, pattern, group, least) in enumerate(KNOWN_FORMATS)))
    scanned = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),  # written with the spans, since ids may be missing or repeated
        known.alias("known"),
        _matches(text, len(KNOWN_FORMATS), _CANDIDATE).alias("candidates"),
    )
    scanned = stage(scanned, "secrets")
    candidates = scanned.filter(F.size("candidates") > 0).select("row", F.explode("candidates").alias("span"))
    accepted = random_strings(candidates.select("span.value").distinct())
    chosen = candidates.join(accepted, F.col("span.value") == F.col("value")).groupBy("row").agg(F.collect_set("value").alias("random"))
    added = F.filter("candidates", lambda span: F.array_contains("random", span["value"]))
    spans = F.array_sort(F.concat("known", F.when(F.col("random").isNotNull(), added).otherwise(F.array().cast(_SPANS))))
    return scanned.join(chosen, "row", "left").select("doc_id", spans.alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of every stretch that the spans cover; overlapping and touching spans are one stretch."""

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] > state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.when(apart | (state["at"] == 0), F.concat(state["done"], F.when(apart, gap).otherwise(""), F.lit(mark))).otherwise(state["done"])
        return F.struct(marked.alias("done"), F.greatest(state["at"], span["stop"]).alias("at"))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    return F.aggregate(F.array_sort(spans), start, cut, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every stored document: counts of the known formats, their checksum, and all spans."""
    names = F.lit(KINDS)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

    found = find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"] < len(KNOWN_FORMATS))
    of_kind = F.transform("spans", lambda span: F.element_at(names, span["kind"] + 1))
    counts = [(F.size("spans") - F.size(F.array_remove(of_kind, name))).cast("long").alias(f"n_{name}") for name, *_ in KNOWN_FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
