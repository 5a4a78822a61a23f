"""Chat formatting of reply trees.

Messages form trees by their parents. Self-joins that double their reach list every path
from a root to a leaf, branches are ranked by score, and each chosen path becomes one
conversation: a text with marked turns, and the stretches of it that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tafelwerk.session import materialize

#: Marks before the role, before the text and after it.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: First character of a control string of this or another common template: <|, <s>, </s>,
#: [INST] and [/INST].
CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"
#: Role whose texts count for the loss.
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text without control strings: backslashes are doubled, and one is put after the
    first character of each control string. Null counts as empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``back`` (steps from the leaf) for every message on
    every path from a leaf to its root.

    ``messages`` has ``tree``, ``node`` and ``parent``. A message whose parent is missing is
    a root; messages that reply to each other in a circle have no root and no path.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jumps = materialize(nodes.join(known, ["tree", "parent"], "left")
                        .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up")))
    roots = jumps.filter("up is null").select("tree", "node")
    inner = jumps.filter("up is not null").select("tree", F.col("up").alias("node")).distinct()
    paths = materialize(nodes.select("tree", "node").join(inner, ["tree", "node"], "left_anti")
                        .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back")))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= largest:
        jumps = jumps.filter("up is not null")
        more = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"),
                                                          (F.col("back") + reach).alias("back"))
        paths = materialize(paths.union(more))
        onward = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
        jumps = materialize(jumps.join(onward, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")))
        reach *= 2
    rooted = paths.join(roots, ["tree", "node"]).select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One conversation for each of the best ``branches`` paths of every tree, or for all.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``role``, ``text``
    and ``score``; other columns are ignored. Paths rank by their mean score, then by the
    smaller leaf; null scores count as 0. Returns ``tree``, ``leaf``, ``rank``,
    ``formatted`` and ``loss``, the ordered code-point offsets (start, end) in
    ``formatted`` of the assistant's texts. Null roles and texts count as empty.
    """
    paths = materialize(reply_paths(messages))
    scored = (paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")),
                         ["tree", "node"])
              .groupBy("tree", "leaf").agg(F.avg("score").alias("score")))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.filter(F.col("rank") <= branches)
    header = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))
    turns = (paths.join(ranked.select("tree", "leaf", "rank"), ["tree", "leaf"])
             .join(messages.select("tree", "node", F.col("role").eqNullSafe(LEARNED_ROLE).alias("learned"),
                                   header.alias("header"), escaped(F.col("text")).alias("body")), ["tree", "node"]))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("header") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("header")
    turns = turns.withColumn("start", start)
    turn = F.struct("start", (F.col("start") + F.length("body")).alias("end"), "learned",
                    F.concat("header", "body", F.lit(END)).alias("turn"))
    return (turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("tree", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t.learned),
                                lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation holds."""
    turns = F.split(formatted, F.lit(END.replace("|", r"\|")))
    body = lambda turn: F.substring(turn, len(START) + 1, 2147483647)
    part = lambda turn, at: unescaped(F.element_at(F.split(body(turn), MESSAGE.replace("|", r"\|")), at))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1),
                       lambda turn: F.struct(part(turn, 1).alias("role"), part(turn, 2).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substring(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations, read them back, and describe what was read.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each row replies to the
    one before it by turn; rows without a turn come first, and ties are ordered by role and
    text. Returns a row per conversation with the number and digest of its turns, the size
    and digest of the text under the loss, and the size of the formatted text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = materialize(conversations.select("conv_id", "turn", "role", "text")
                           .withColumn("node", F.row_number().over(order))
                           .select(F.struct("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"),
                                   "role", "text", F.lit(0.0).alias("score")))
    read = format_reply_trees(messages).select(
        F.col("tree.conv_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
