"""Conversations cut into training windows of a token budget.

A running sum of turn sizes places every turn on a line, and the cell of the
line in which a turn ends decides its window, so windows begin and end with
whole turns and no turn waits for another to be placed. Every window after the
first repeats the conversation's system turn and the latest turns before it, as
far as the history budget reaches. Repeated turns give context only: the loss
mask covers each assistant text once, in the window that it belongs to.

The template marks turns with control strings. Where a text holds such a
string, of this template or another common one, a word joiner after its first
character breaks it; reading a window back takes the joiner out again.

Long conversations are treated in chapters of ``CHAPTER`` turn numbers, so a
task holds one chapter of them at most. Null roles and texts count as empty;
turns without a number come first, ties go by role and text. Repeated rows are
turns like any other. Only the four named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
JOINER = "⁠"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
# A chapter has 2 ** CHAPTER_BITS turn numbers and can repeat turns from the last CARRIED numbers before it.
CHAPTER_BITS, CARRIED = 9, 16
CHAPTER = 1 << CHAPTER_BITS
# Why a turn is in a chapter: it is the system turn of an earlier one, recent history, or the chapter's own.
SYSTEM, HISTORY, OWN = 0, 1, 2


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])({JOINER}*){CONTROL}", f"$1{JOINER}$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){JOINER}({JOINER}*){CONTROL}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Up to six letters, three digits or one other mark to a token."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def _chaptered(conversations: DataFrame) -> DataFrame:
    """All turns by chapter, with copies of those that later chapters repeat."""
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("chapter", F.coalesce(F.shiftright("turn", CHAPTER_BITS), F.lit(-(1 << 62))))
    late = (F.col("turn").bitwiseAND(F.lit(CHAPTER - 1)) >= CHAPTER - CARRIED) & (F.col("role") != "system")
    own = rows.withColumn("kind", F.lit(OWN))
    history = rows.where(late).withColumn("chapter", F.col("chapter") + 1).withColumn("kind", F.lit(HISTORY))
    first = rows.where("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("turn", "text", "chapter")).alias("first"))
    chapters = rows.select(F.col("conv_id").alias("_conv"), F.col("chapter").alias("_chapter")).distinct()
    later = first.join(chapters, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_chapter") > F.col("first.chapter")))
    system = later.select("conv_id", "first.turn", F.lit("system").alias("role"), "first.text", F.col("_chapter").alias("chapter"), F.lit(SYSTEM).alias("kind"))
    return own.unionByName(history).unionByName(system)


def format_windows(
    conversations: DataFrame, budget: int = 1024, history: int = 256, tokens: Callable[[Column], Column] = estimated_tokens
) -> DataFrame:
    """One row per window: conv_id, chapter and place (their order), text,
    repeated (how many turns at its start are context from before) and loss
    (spans of the text in code points, end exclusive).

    A window has at most ``budget`` tokens, up to ``history`` of them repeated,
    unless the system turn or a single turn is longer than its share."""
    chapter = Window.partitionBy("conv_id", "chapter")
    before = chapter.orderBy("kind", "turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit("\n"))
    turns = (
        _chaptered(conversations)
        .withColumn("head", F.length(head)).withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat(head, "body", F.lit(END)))
        .withColumn("size", tokens(F.col("text")) + 4).withColumn("body", F.length("body"))
        .withColumn("end", F.sum("size").over(before)).withColumn("start", F.col("end") - F.col("size"))
        .withColumn("at", F.sum(F.length("piece")).over(before) - F.length("piece"))
        .withColumn("is_system", (F.col("role") == "system") & (F.count(F.when(F.col("role") == "system", 1)).over(before) == 1))
        .withColumn("fixed", F.coalesce(F.max(F.when(F.col("is_system"), F.col("size"))).over(chapter), F.lit(0)))
    )
    # Turns that end in one cell add up to less than two cells: the first may begin before it.
    # A turn longer than a cell stands alone.
    cell = F.greatest(F.lit(1), F.floor((budget - history - F.col("fixed")) / 2))
    place = F.floor((F.col("end") - 1) / cell) * 2 + (F.col("size") <= cell).cast("int")
    recent = F.collect_list(F.when(F.col("role") != "system", F.col("piece"))).over(chapter.orderBy("start").rangeBetween(-history, -1))
    own = F.col("kind") == OWN
    windows = turns.withColumn("place", place).withColumn("recent", recent).groupBy("conv_id", "chapter", "place").agg(
        F.sort_array(F.collect_list(F.when(own, F.struct("at", "head", "body", "piece", (F.col("role") == "assistant").alias("learned"))))).alias("turns"),
        F.min_by("recent", F.when(own, F.col("start"))).alias("recent"),
        F.max(F.when(own & F.col("is_system"), F.col("piece"))).alias("system"),
        F.max(F.when(F.col("kind") == SYSTEM, F.col("piece"))).alias("carried"),
    )
    earlier = chapter.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    system = F.coalesce(F.first(F.coalesce("carried", "system"), ignorenulls=True).over(earlier), "carried")
    before_it = F.concat(F.filter(F.array(system), lambda x: x.isNotNull()), "recent")
    windows = windows.withColumn("before_it", before_it).where(F.size("turns") > 0)
    context = F.array_join("before_it", "")
    shift = F.length(context) - F.col("turns")[0]["at"]
    loss = F.transform(
        F.filter("turns", lambda t: t["learned"]),
        lambda t: F.struct((shift + t["at"] + t["head"]).alias("start"), (shift + t["at"] + t["head"] + t["body"]).alias("end")),
    )
    return windows.select(
        "conv_id", "chapter", "place", F.concat(context, F.array_join("turns.piece", "")).alias("text"), F.size("before_it").alias("repeated"), loss.alias("loss")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The turns that each window adds, taken from its text: the columns of the
    window plus ``turns`` (role, line break and text of each) and ``learned``
    (the texts under its loss mask)."""
    pieces = F.split("text", F.lit(END.replace("|", r"\|")))
    added = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    return windows.select(
        "*",
        F.transform(added, lambda p: unescape(F.substring(p, len(BEGIN) + 1, 1 << 30))).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"]))).alias("learned"),
    )


def digest_windows(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows, to compare with
    the source: the number of turns, a digest of all turns (role, line break,
    text, line break), the length and a digest of what is learned, and the
    characters of all windows."""
    read = read_windows(windows).select(
        "conv_id",
        F.struct("chapter", "place", F.concat(F.array_join("turns", "\n"), F.lit("\n")).alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"),
        F.size("turns").alias("n"), F.length("text").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
