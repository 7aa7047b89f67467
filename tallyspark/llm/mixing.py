"""Mix sources to target sizes by entropy balancing, and round the rates to whole copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import bucket_count
from tallyspark.session import stage
from tallyspark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
_ROWS_PER_SLICE = 500_000
_STEPS_PER_ROUND = 4
_MOST_ROUNDS = 25
_SHIFTS = 32


def word_count(text: Column) -> Column:
    """Number of words of the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _with_matches(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """``left`` with the other columns of ``right`` where ``names`` are equal; null equals null."""
    right = right.withColumnsRenamed({name: f"other_{name}" for name in names})
    joined = left.join(right, [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in names])
    return joined.drop(*(f"other_{name}" for name in names))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), growth: float = 1.5, most_copies: int = 2) -> DataFrame:
    """Share ``growth`` times all words among the sources by weight.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    in order of their names, null last, take the ``weights`` in turn. No target
    exceeds ``most_copies`` times its source's size; what is cut there is shared
    among the others by weight. Adds ``target``.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.lit(list(weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * most_copies)
    # Sources fill up in order of most / weight; what the earlier ones cannot take lifts the level of the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * growth
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level).withColumn("open", F.col("most") / F.col("weight") > F.col("level"))
    shared = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("most") / F.col("weight"))).over(everything)
    target = F.when(F.col("open"), F.col("weight") * shared).otherwise(F.col("most"))
    return rows.select("source", "source_size", target.alias("target"))


def balance_rates(classes: DataFrame, targets: DataFrame, most_copies: int = 2, tolerance: float = 1e-7) -> DataFrame:
    """Expected copies of a document by source and size, so that every source meets its target.

    Among all rates that meet the targets, these stay closest in entropy to one
    copy each: ``min(most_copies, exp(tilt * size))``, with one tilt per source.
    The tilts maximise the concave dual; each Newton step sums the gradient and
    curvature over ``classes`` (``source``, ``size``, ``n`` documents), and a
    step that leaves the interval known to hold the solution halves it instead.
    """
    unit = F.col("size") / F.col("unit")
    spread = classes.filter("size > 0").groupBy("source").agg(
        F.min("size").alias("least"), (F.sum(F.col("size") * F.col("size") * F.col("n")) / F.sum(F.col("size") * F.col("n"))).alias("unit")
    )
    share = F.col("target") / F.col("source_size")
    tilts = (
        targets.filter("source_size > 0")
        .withColumnRenamed("source", "name")
        .join(spread, F.col("name").eqNullSafe(F.col("source")))
        .select(
            "name", "target", "unit",
            F.log(share).alias("tilt"),
            (F.least(F.log(share), F.lit(0.0)) * F.col("unit") / F.col("least")).alias("low"),
            (F.lit(most_copies).cast("double") * F.col("unit") / F.col("least")).alias("high"),
            F.lit(1.0).alias("error"),
        )
    )
    tilts, filled = stage(tilts, "mixing"), classes.filter("size > 0")
    rate = F.least(F.lit(float(most_copies)), F.exp(F.least(F.col("tilt") * unit, F.lit(50.0))))
    for _ in range(_MOST_ROUNDS):
        for _ in range(_STEPS_PER_ROUND):
            words = F.col("size") * F.col("n") * rate
            sums = (
                filled.join(tilts, F.col("source").eqNullSafe(F.col("name")))
                .groupBy("name", "target", "unit", "tilt", "low", "high")
                .agg(F.sum(words).alias("got"), F.sum(F.when(rate < most_copies, words * unit).otherwise(0.0)).alias("slope"))
            )
            over = F.col("got") > F.col("target")
            low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
            step = F.col("tilt") - (F.col("got") - F.col("target")) / F.nullif("slope", F.lit(0.0))
            inside = (step > low) & (step < high)
            error = F.abs(F.col("got") - F.col("target")) / F.col("target")
            tilt = F.when(error < tolerance, F.col("tilt")).when(inside, step).otherwise((low + high) / 2)
            tilts = sums.select("name", "target", "unit", tilt.alias("tilt"), low.alias("low"), high.alias("high"), error.alias("error"))
        tilts = stage(tilts, "mixing")
        if not tilts.filter(F.col("error") > tolerance).limit(1).count():
            break
    else:
        raise RuntimeError(f"the rates still miss their targets after {_MOST_ROUNDS * _STEPS_PER_ROUND} steps")
    found = classes.join(tilts.select("name", "tilt", "unit"), F.col("source").eqNullSafe(F.col("name")), "left")
    return found.select("source", "size", "n", F.coalesce(F.round(rate, 6), F.lit(0.0)).alias("rate"))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    growth: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How many copies of each document the mix takes, so that every source comes near its target.

    Returns one row per document: ``doc_id``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` and ``taken`` (words, copies
    counted). Rates are rounded along the documents of a source in order of
    size, carrying the remainder on, so a source misses its target by less than
    its longest document; of several starting remainders, each source uses the
    one that comes closest. Which of several equally long documents get the
    extra copy depends on a hash of the id only. A null source is a source of
    its own; texts that are null or hold no words count 0 and are not taken.
    ``row_col`` names a unique long column that tells rows apart whose ids are
    missing or repeated; it is returned as well.
    """
    row_key = [row_col] if row_col else []
    sized = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *row_key
    )
    sized = stage(sized, "mixing")
    slices = bucket_count(sized.count(), _ROWS_PER_SLICE)
    sized = sized.withColumn("slice", F.pmod(F.xxhash64(F.coalesce("doc_id", *row_key)), F.lit(slices)))
    classes = stage(sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), "mixing")
    sizes = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stage(source_targets(sizes, weights, growth, most_copies), "mixing")
    rates = balance_rates(classes.groupBy("source", "size").agg(F.sum("n").alias("n")), targets, most_copies)

    # Documents stand in order of size, then slice: sum the smaller sizes first, then the earlier slices of the same size.
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    rates = rates.withColumn("below", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0.0)))
    placed = _with_matches(classes, rates.drop("n"), "source", "size")
    before = F.col("below") + F.col("rate") * F.coalesce(F.sum("n").over(earlier), F.lit(0))
    placed = placed.withColumn("before", before).drop("below")
    placed = stage(_with_matches(placed, targets, "source"), "mixing")

    def copies_up_to(turn: Column) -> Column:
        return F.floor(F.round(F.col("before") + turn * F.col("rate") + F.col("shift"), 6))

    shifts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(_SHIFTS - 1)), lambda k: k / _SHIFTS)).alias("shift")
    words = F.col("size") * (copies_up_to(F.col("n")) - copies_up_to(F.lit(0)))
    tried = placed.select("*", shifts).groupBy("source", "target", "shift").agg(F.sum(words).alias("words"))
    miss = F.abs(F.col("words") - F.col("target"))
    placed = _with_matches(placed, tried.groupBy("source").agg(F.min_by("shift", F.struct(miss, "shift")).alias("shift")), "source")

    shuffled = F.xxhash64(F.coalesce("doc_id", *row_key), F.lit(7))
    turn = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy(shuffled, "doc_id", *row_key))
    copies = F.when(F.col("size") > 0, copies_up_to(F.col("turn")) - copies_up_to(F.col("turn") - 1)).otherwise(0)
    counted = _with_matches(sized.withColumn("turn", turn), placed, "source", "size", "slice").withColumn("copies", copies.cast("int"))
    return counted.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *row_key)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every stored document."""
    return mix_documents(read_table(spark, data_dir, "documents")).drop("copies")
