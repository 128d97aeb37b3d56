"""Reply trees to training conversations, in Spark's own functions only.

Messages name the message they answer. Self-joins that double the distance they
look up the tree give every message its root and the sum of scores on its path, in as
many rounds as the logarithm of the longest path. The branches of a tree, one for each message without an answer,
are ranked by the mean score of their messages; the best ones are followed back
to the root and each is formatted as one conversation.

Each turn is written ``<s>role\\ntext</s>``. Control strings inside a text get a backslash after their first
character, or one more if they have some, so no text can open or close a turn, and reading back
takes it away again. ``loss`` lists where the assistant's texts stand.

Null text is empty text; a null role is an empty one. A message whose parent is missing is a
root; messages that answer each other in a circle have no root and form no conversation. Messages with a
null tree, and turns with a null conv_id, can't be told to belong together: they form no conversation either. Message ids
must differ within a tree. The ids alone take part in the joins until the paths are chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tables import saved

OPEN, CLOSE = "<s>", "</s>"
#: What follows the first character of a control string: of this template, and of others that a tokenizer may know.
_REST = r"(?=/?s>|/?INST\]|/?SYS>>|</?SYS>>|\|)"
TREE = ["tree", "node"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*+){_REST}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_REST}", "$1")


def turn_messages(turns: DataFrame) -> DataFrame:
    """Messages (tree, node, parent, score, role, text) of conversations stored by turn: each answers the one before.
    Rows with equal turns are ordered by role and text; all are kept."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), number.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def follow_up(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's distance to its root and the scores on the way, and the jumps of 1, 2, 4, ... messages up."""
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    state = saved(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")), "replies")
    jumps, most = [], state.count().bit_length()
    while len(jumps) <= most and not state.filter("up is not null").isEmpty():
        jumps.append(state.filter("up is not null").select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"), F.col("depth").alias("depth2"))
        open_rows = state.filter("up is not null").join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.coalesce("total2", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth"))
        state = saved(state.filter("up is null").unionByName(open_rows), "replies")
    return state.filter("up is null"), jumps


def best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """(tree, leaf, rank, node, back): the messages of the ``branches`` best branches of each tree, or of all."""
    rooted, jumps = follow_up(messages)
    answered = messages.select("tree", F.col("parent").alias("node")).distinct()
    leaves = rooted.join(answered, TREE, "left_anti")
    ranked = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node")))
    chosen = ranked if branches is None else ranked.filter(F.col("rank") <= branches)
    paths = chosen.select("tree", F.col("node").alias("leaf"), "rank", "node", F.lit(0).cast("long").alias("back"))
    for i, jump in enumerate(jumps):
        above = paths.join(jump, TREE).select("tree", "leaf", "rank", F.col("up").alias("node"), (F.col("back") + 2**i).alias("back"))
        paths = saved(paths.unionByName(above), "paths")  # else each round's plan would hold the one before twice
    return paths


def format_conversations(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """(tree, leaf, rank, formatted, loss): one row for each chosen branch. ``loss`` holds the start (from 1) and length
    of each assistant text in ``formatted``."""
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    written = messages.select("tree", "node", F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n")).alias("head"), text.alias("body"), (role == "assistant").alias("learn"))
    turns = best_paths(messages, branches).join(written, TREE)
    size = F.length("head") + F.length("body") + len(CLOSE)
    end = F.sum(size).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("back")))
    span = F.struct((end - size + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length"))
    turn = F.struct((-F.col("back")).alias("at"), F.concat("head", "body", F.lit(CLOSE)).alias("turn"), F.when(F.col("learn"), span).alias("span"))
    whole = turns.select("tree", "leaf", "rank", turn.alias("t")).groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return whole.select("tree", "leaf", "rank", F.array_join("t.turn", "").alias("formatted"), F.filter("t.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as (role, text)."""
    def turn(written: Column) -> Column:
        head = F.substring_index(written, "\n", 1)
        return F.struct(F.url_decode(head.substr(F.lit(len(OPEN) + 1), F.length(head))).alias("role"), unescape(written.substr(F.length(head) + 2, F.length(written))).alias("text"))
    parts = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format all conversations of ``turns`` (conv_id, turn, role, text) and describe what can be read back from them."""
    rows = format_conversations(saved(turn_messages(turns), "messages"), branches)
    back = rows.withColumns({"turns": read_turns(F.col("formatted")), "learnt": F.array_join(F.transform("loss", lambda s: unescape(F.col("formatted").substr(s["start"], s["length"]))), "")})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
