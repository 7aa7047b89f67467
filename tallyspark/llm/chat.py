"""Format conversations into training windows of limited length. Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

BEGIN, END = "<|turn|>", "<|end|>"
_CONTROL = r"(?=\|(?:turn|end)\|>|/?s>|/?INST\])"
_TURN_COST = 3  # tokens of a turn's two marks and the line break after its role


def escape(text: Column) -> Column:
    r"""Text in which no control string of this or common chat templates is left.

    A backslash goes between the opening bracket and the rest: ``<|end|>``
    becomes ``<\|end|>``. Where backslashes stand there already, one is added,
    so that ``unescape`` restores every text exactly.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def most_tokens(text: Column, letters_per_token: float) -> Column:
    """Tokens that a byte-level tokenizer makes of a text at most.

    No token is shorter than a byte, so every byte counts as one, except that
    ``letters_per_token`` unaccented letters and spaces share one. At 1 the
    bound holds for every text and tokenizer.
    """
    letters = F.length(F.regexp_replace(text, "[^A-Za-z ]+", ""))
    return F.octet_length(text) - letters + F.ceil(letters / letters_per_token)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    letters_per_token: float = 2,
    learn_from: str = "assistant",
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Cut conversations into windows of whole turns and format each as one string.

    Tokens are counted by the upper bound ``most_tokens``; the marks of a turn
    should be single tokens of the tokenizer. Prefix sums assign every turn to
    one window, so that a window holds at most ``budget`` tokens together with
    what it repeats: the conversation's first turn if it is a system turn, and
    as many of the preceding window's last turns as fit in ``history`` tokens.
    A turn that needs more than half of what these leave gets a window to
    itself. Turns are never cut, so a window is longer than the budget if its
    only new turn needs more than they leave, or the system turn does.

    Returns one row per window: ``conv_id``, ``window`` (from 0), ``text``,
    ``n_repeated`` (leading turns that earlier windows hold already) and
    ``loss``, the spans to learn from as ``start`` and ``length`` in code
    points: texts of ``learn_from`` turns, each in one window only. Null texts
    and roles count as empty. Turns with equal numbers are ordered by role and
    text, and repeated rows are kept.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    bound = most_tokens(escape(F.col("text")), letters_per_token) + most_tokens(escape(F.col("role")), letters_per_token)
    rows = rows.withColumn("tokens", bound + _TURN_COST)
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = talk.rowsBetween(Window.unboundedPreceding, -1)
    first = F.first(F.struct("role", "text", "tokens")).over(talk)
    rows = rows.withColumns({"place": F.row_number().over(talk), "first": first, "sum_before": F.coalesce(F.sum("tokens").over(before), F.lit(0))})
    system = F.col("first.role") == "system"
    room = F.greatest(budget - history - F.when(system, F.col("first.tokens")).otherwise(0), F.lit(2))
    rows = rows.withColumns({"room": room, "large": F.col("tokens") > room / 2})
    alone = F.col("large") | F.coalesce(F.lag("large").over(talk), F.lit(False))
    widest = F.max(F.when(~F.col("large"), F.col("tokens"))).over(Window.partitionBy("conv_id"))
    rows = rows.withColumns({"alone": alone, "widest": F.coalesce(widest, F.lit(0))})
    # Prefix sums begin anew on both sides of a large turn. A window takes the turns that begin in one stretch of
    # them, which is shorter than the room by the widest of these turns, since the last one may reach beyond it.
    since = F.coalesce(F.max(F.when(F.col("alone"), F.col("sum_before"))).over(talk), F.lit(0))
    rows = rows.withColumn("stretch", F.floor((F.col("sum_before") - since) / (F.col("room") - F.col("widest"))))
    starts = F.col("alone") | (F.lag("stretch").over(talk) != F.col("stretch"))
    rows = rows.withColumn("window", F.sum(F.when(F.coalesce(starts, F.lit(False)) & (F.col("place") > 1), 1).otherwise(0)).over(talk))
    rest = Window.partitionBy("conv_id", "window").orderBy(F.desc("place"))
    rows = rows.withColumns({"to_end": F.sum("tokens").over(rest), "windows": F.max("window").over(Window.partitionBy("conv_id"))})

    def entry(window: Column, repeated: bool) -> Column:
        return F.struct(window.alias("window"), F.lit(repeated).alias("repeated"))

    repeats = (F.col("to_end") <= history) & (F.col("window") < F.col("windows")) & ~(system & (F.col("place") == 1))
    own = F.array(entry(F.col("window"), False))
    again = F.when(repeats, F.array(entry(F.col("window") + 1, True)))
    leading = system & (F.col("place") == 1) & (F.col("windows") > 0)
    everywhere = F.when(leading, F.transform(F.sequence(F.lit(1).cast("long"), F.greatest("windows", F.lit(1))), lambda w: entry(w, True)))
    entries = F.concat(own, F.coalesce(again, everywhere, F.array().cast("array<struct<window:bigint,repeated:boolean>>")))
    placed = rows.select("conv_id", "place", "role", "text", F.explode(entries).alias("in")).select("conv_id", "place", "role", "text", "in.*")

    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit("\n"))
    placed = placed.withColumns({"head": head, "body": escape(F.col("text"))})
    size = F.length("head") + F.length("body") + len(END)
    offset = F.coalesce(F.sum(size).over(Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((offset + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    placed = placed.withColumn("span", F.when((F.col("role") == learn_from) & ~F.col("repeated"), span))
    pieces = F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"))))
    return placed.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.count_if("repeated").alias("n_repeated"),
        F.array_sort(F.collect_list("span")).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Restore conversations from formatted windows.

    Returns one row per conversation: ``conv_id``, ``turns`` (array of
    ``role`` and ``text``), ``learned`` (all text under the loss spans) and
    ``formatted_chars``.
    """
    parts = F.transform(F.split("text", r"<\|end\|>", -1), lambda part: F.substring(part, F.lit(len(BEGIN) + 1), F.length(part)))
    own = F.expr("slice(parts, int(n_repeated) + 1, size(parts) - int(n_repeated) - 1)")

    def restore(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    learned = F.transform("loss", lambda span: unescape(F.substring(F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int"))))
    read = windows.withColumn("parts", parts).select(
        "conv_id", F.struct("window", F.transform(own, restore).alias("turns"), F.array_join(learned, "").alias("learned")).alias("read"), F.length("text").alias("chars")
    )
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("read")).alias("read"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id", F.flatten("read.turns").alias("turns"), F.array_join("read.learned", "").alias("learned"), "formatted_chars"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the windows, as counts and checksums."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every stored conversation."""
    return conversation_digests(read_table(spark, data_dir, "conversations"))
