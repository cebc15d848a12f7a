"""Conversation selection from reply trees, using only built-in Spark functions.

Messages are rows of ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Trees are traversed
as *edges*, in which a ``content`` hash replaces role and text. Each self-join doubles the distance from a message to
its known ancestor (pointer jumping), so a tree of depth d takes log2(d) joins. Only the selected texts are shuffled,
and only once.

A conversation with more than ``TASK_MESSAGES`` rows is *large*. Its rows are numbered using range partitioning and its
texts are attached by a join. The result is the same, but no single task processes the whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    nanvl,
    spark_partition_id,
    struct,
    xxhash64,
)

from footfall.frames import (
    broadcast_if_small,
    join_null_safe,
    bloom_prefilter,
    union_by_name,
)
from footfall.llm.text import text_or_empty
from footfall.workspace import materialize

TASK_MESSAGES = 100_000


def build_tree_edges(messages: DataFrame) -> DataFrame:
    """Build the edge list for reply trees."""
    return messages.select(
        "conv_id", "message_id", "parent_id", "score", _content_hash()
    )


def build_chain_edges(turns: DataFrame) -> DataFrame:
    """Build edges for flat conversations (``conv_id``, ``turn``, ``role``, ``text``), linking each row to the previous.

    Every row is a message, including duplicates. Ties on turn are broken by role and hash, and null turns sort last.
    """
    order = [asc_nulls_last("turn"), asc("role"), asc("content")]
    rows = _add_row_number(
        turns.select("conv_id", "turn", "role", _content_hash()), order, "message_id"
    )
    return rows.selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "0D AS score",
        "content",
    )


def select_best_paths(edges: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` root-to-leaf paths, or on all paths if None.

    Each row has ``conv_id``, the path's ``branch`` (one-based rank) and ``score``, and the message's zero-based
    ``position``, ``message_id`` and ``content``. Paths are ranked by highest mean message score, then greatest length,
    then smallest leaf id. Null and NaN scores count as 0.

    A message whose parent is null or missing is a root. Messages with a null id are excluded, as are messages in a
    cycle and their descendants. Rows with the same id within a conversation are deduplicated, keeping the highest
    score. Null ``conv_id``s are treated as equal.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    fields = struct(score.alias("score"), "parent_id", "content")
    # Wrap the conversation id in a struct to make the join key null-safe.
    deduped = (
        edges.filter("message_id IS NOT NULL")
        .groupBy("conv_id", "message_id")
        .agg(F.max(fields).alias("fields"))
    )
    nodes = materialize(
        deduped.select(struct("conv_id").alias("tree"), "message_id", "fields.*")
    )
    ancestor_tables, path_totals = _build_ancestor_tables(nodes)

    parents = nodes.select("tree", col("parent_id").alias("message_id")).distinct()
    leaves = path_totals.join(parents, ["tree", "message_id"], "left_anti").withColumn(
        "score", expr("total / length")
    )
    order = [desc("score"), desc("length"), asc("message_id")]
    if branches is None:
        paths = _add_row_number(
            materialize(leaves).withColumn("conv_id", col("tree.conv_id")),
            order,
            "branch",
        )
    else:
        # Spark also applies this limit map-side, before the shuffle.
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(*order))
        paths = leaves.withColumn("branch", rank).filter(col("branch") <= branches)
    paths = paths.selectExpr(
        "tree",
        "bigint(branch) AS branch",
        "score",
        "message_id",
        "length - 1 AS position",
    )

    # Join the most distant ancestors first, so most of a path's rows are produced only in the last joins.
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        current = struct("message_id", "position")
        ancestor = struct(
            col("ancestor").alias("message_id"),
            (col("position") - (1 << level)).alias("position"),
        )
        paths = paths.join(ancestor_table, ["tree", "message_id"], "left")
        paths = paths.select(
            "tree", "branch", "score", inline(array(current, ancestor))
        ).filter("position >= 0")
    paths = paths.join(nodes.drop("score"), ["tree", "message_id"])
    return paths.select(
        "tree.conv_id", "branch", "score", "position", "message_id", "content"
    )


def join_message_texts(paths: DataFrame, messages: DataFrame) -> list[DataFrame]:
    """Add each message's ``role`` and ``text`` to the output of ``select_best_paths``. Nulls become empty strings.

    The first DataFrame is partitioned by conversation. Large conversations, if any, are returned in a second one.
    """
    regular, large = _split_large_conversations(materialize(paths))
    payload = struct(
        text_or_empty("role").alias("role"), text_or_empty().alias("text")
    ).alias("said")

    def prefilter_texts(selected: DataFrame) -> DataFrame:
        return bloom_prefilter(
            messages.select("conv_id", _content_hash(), payload),
            selected,
            xxhash64("conv_id", "content"),
        )

    # Unlike a join, this window can share its partitioning with the downstream formatting step.
    text_window = (
        Window.partitionBy("conv_id", "content")
        .orderBy("branch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = union_by_name([prefilter_texts(regular), regular]).repartition("conv_id")
    tables = [
        combined.withColumn("said", first("said").over(text_window)).filter(
            "branch IS NOT NULL"
        )
    ]
    if large is not None:
        # Materialize the texts so adaptive query execution can split a skewed join when a message is on many paths.
        texts = materialize(
            prefilter_texts(large).dropDuplicates(["conv_id", "content"])
        )
        tables.append(join_null_safe(large, texts, ["conv_id", "content"]))
    return [table.select(*paths.columns, "said.*") for table in tables]


def _split_large_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular and large conversations. The second result is None if there are no large ones."""
    conv_key = struct("conv_id")
    sizes = rows.groupBy("conv_id").count()
    large_keys = materialize(
        sizes.filter(col("count") > TASK_MESSAGES).select(conv_key.alias("large"))
    )
    if not large_keys.count():
        return rows, None
    large_keys = broadcast_if_small(large_keys)
    join_condition = conv_key == col("large")
    return rows.join(large_keys, join_condition, "left_anti"), rows.join(
        large_keys, join_condition, "left_semi"
    )


def _add_row_number(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a one-based row number within each conversation as column ``name``."""
    regular, large = _split_large_conversations(rows)
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    numbered = regular.withColumn(name, row_number.cast("bigint"))
    if large is None:
        return numbered
    # A *run* is a conversation's rows in one range partition. Their ids are consecutive, so they only need an offset.
    id_cols = {
        "run": struct("conv_id", spark_partition_id().alias("range")),
        name: monotonically_increasing_id(),
    }
    indexed = materialize(large.orderBy("conv_id", *order).withColumns(id_cols))
    runs = indexed.groupBy("run").agg(
        count("*").alias("size"), F.max(name).alias("last")
    )
    offset = F.sum("size").over(
        Window.partitionBy("run.conv_id").orderBy("last")
    ) - col("last")
    offsets = broadcast_if_small(materialize(runs.select("run", offset.alias("shift"))))
    numbered_large = indexed.join(offsets, "run").withColumn(
        name, col(name) + col("shift")
    )
    return numbered.union(numbered_large.select(numbered.columns))


def _content_hash() -> Column:
    return xxhash64(text_or_empty("role"), text_or_empty()).alias("content")


def _build_ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return a 2**k-th ``ancestor`` table per k, and each message's path ``length`` and ``total`` score to its root.

    Depths are contiguous, so if no message reaches its root in an iteration, only cycles and their descendants remain.
    """
    state = nodes.select(
        "tree",
        "message_id",
        col("parent_id").alias("ancestor"),
        lit(1).cast("bigint").alias("length"),
        col("score").alias("total"),
    )
    ancestor_tables = []
    resolved = []
    prev_n_pending = None
    while True:
        pending = state.filter("ancestor IS NOT NULL")
        resolved.append(state.filter("ancestor IS NULL"))
        if (n_pending := pending.count()) in (0, prev_n_pending):
            return ancestor_tables, union_by_name(resolved)
        ancestor_tables.append(pending.select("tree", "message_id", "ancestor"))
        ancestors = union_by_name([pending, *resolved]).toDF(
            "tree", "ancestor", "next", "more_length", "more_total"
        )
        joined = pending.join(ancestors, ["tree", "ancestor"], "left").select(
            "tree",
            "message_id",
            col("next").alias("ancestor"),
            expr("length + coalesce(more_length, 0)").alias("length"),
            expr("total + coalesce(more_total, 0)").alias("total"),
        )
        state = materialize(joined)
        prev_n_pending = n_pending
