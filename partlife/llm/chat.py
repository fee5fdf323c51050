"""Chat transcripts from reply trees.

Messages form trees: each names the message it answers.  Self-joins that double
the distance each time list every path from a root to a leaf, branches are
ranked by score, and each chosen path becomes one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlife.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can stand: a backslash goes before each backslash and inside each ``<|``."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(" ")), F.lit("\n"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message on the path to each leaf: ``tree_id, leaf, node_id, distance`` (from the leaf).

    Round k joins the messages found so far with each message's 2^k-th ancestor,
    so a path of n messages takes log2(n) rounds.  A message whose parent is null
    or missing is a root.  Messages that answer each other in a circle, and those
    below them, have no root and are left out.
    """
    nodes = messages.select("tree_id", "node_id").distinct()
    above = (messages.select("tree_id", F.col("node_id").alias("below"), F.col("parent_id").alias("node_id")).distinct()
             .join(nodes, ["tree_id", "node_id"], "left_semi").withColumnRenamed("node_id", "up"))
    above = stored(above.select("tree_id", "below", "up"))
    parents = above.select("tree_id", F.col("up").alias("node_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "node_id"], "left_anti")
    paths, step = leaves.select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("distance")), 1
    roots = nodes.join(above.select("tree_id", F.col("below").alias("node_id")), ["tree_id", "node_id"], "left_anti")
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while step < largest and not above.isEmpty():
        farther = (paths.join(above.withColumnRenamed("below", "node_id"), ["tree_id", "node_id"])
                   .select("tree_id", "leaf", F.col("up").alias("node_id"), (F.col("distance") + step).alias("distance")))
        paths = stored(paths.union(farther))
        above = stored(above.join(above.select("tree_id", F.col("below").alias("up"), F.col("up").alias("top")), ["tree_id", "up"])
                       .select("tree_id", "below", F.col("top").alias("up")))
        step *= 2
    return paths.join(paths.join(roots, ["tree_id", "node_id"]).select("tree_id", "leaf"), ["tree_id", "leaf"], "left_semi")


def conversations_from_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best paths of each reply tree.

    ``messages`` has ``tree_id, node_id, parent_id, role, text, score``; node ids
    are unique in a tree, and no id is null.  Paths are ranked by mean score (null: 0), longer ones
    first among equals, then by leaf id.  Returns one row per chosen path:
    ``tree_id, leaf, n_turns, formatted, loss_spans``.  ``formatted`` has a
    start mark, role, text and end mark for each turn; control strings inside
    texts are escaped reversibly, and null texts are empty.  ``loss_spans`` lists
    start and length, in code points, of each assistant text.
    """
    turns = root_to_leaf_paths(messages).join(messages.select("tree_id", "node_id", "role", "text", "score"), ["tree_id", "node_id"])
    ranks = (turns.groupBy("tree_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"), F.count("*").alias("n"))
             .withColumn("branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("n"), "leaf")))
             .where(F.col("branch") <= branches).select("tree_id", "leaf"))
    piece = F.concat(_header(F.col("role")), escaped(F.col("text")), F.lit(END + "\n"))
    earlier = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (turns.join(ranks, ["tree_id", "leaf"]).withColumn("piece", piece)
              .withColumn("at", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0))))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("at") + F.length(_header(F.col("role")))).alias("start"), F.length(escaped(F.col("text"))).cast("long").alias("length")))
    row = F.struct((-F.col("distance")).alias("order"), "piece", span.alias("span"))
    return (placed.groupBy("tree_id", "leaf").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(row)).alias("rows"))
            .select("tree_id", "leaf", "n_turns", F.array_join("rows.piece", "").alias("formatted"),
                    F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_spans")))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation, unescaped: an array of ``role, text``."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id, turn, role, text``) and report what the output reads back as.

    Rows of a conversation are taken by turn, equal turns by role and text, each
    answering the one before.  Returns ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars``: hashes of all roles and texts, and
    of the unescaped text under the loss mask.  Rows without a conv_id form one
    conversation; other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = stored(turns.select("conv_id", F.row_number().over(order).cast("long").alias("node_id"), "role", "text")
                      .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("none")).alias("tree_id"), "node_id",
                              (F.col("node_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")))
    done = conversations_from_trees(messages)
    loss = unescaped(F.array_join(F.transform("loss_spans", lambda s: F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))), ""))
    said = F.array_join(F.transform(parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.when(F.col("tree_id") != "none", F.col("tree_id")).cast("long").alias("conv_id"), "n_turns",
        F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
