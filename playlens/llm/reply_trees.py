"""Select the highest-scoring root-to-leaf paths of reply trees using pointer doubling.

Each message points to an ancestor, initially its parent. Each self-join doubles the pointer distance and accumulates
scores along the path, so after ``log2(depth)`` joins every leaf has the length and total score of its branch.
The same pointers, longest first, are then used to reconstruct the selected branches. A message takes part in only as
many joins as its depth requires, rows stay fixed-size, and texts are joined back only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.rows import text_or_empty
from playlens.operators import prefilter
from playlens.operators.joins import lookup_join, union_all
from playlens.operators.ranking import keep_last, top_n_per_group
from playlens.sources.scratch import materialize, short_lived

_MESSAGE_KEY = ["conv_id", "message_id"]
_POINTER_COLUMNS = ["ancestor", "length", "total"]


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return ``(conv_id, branch, branch_score, turn, role, text)`` for each turn of each conversation's best branches.

    ``messages`` has columns ``(conv_id, message_id, parent_id, role, text, score)``. A branch is a root-to-leaf path.
    Branches are ranked from 1 by mean score, then length, then leaf id. Turns are numbered from 0.

    A null role or text becomes an empty string, and a null or NaN score becomes 0. A message whose parent is null or
    missing is a root. Messages are deduplicated by id, keeping the highest score. Messages with a null conversation or
    message id are dropped, as are those that never reach a root because their ancestors form a cycle.
    """
    score = F.coalesce(
        F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")
    parent = F.col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    cleaned = messages.select(
        *_MESSAGE_KEY,
        parent,
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        score,
    )
    nodes = materialize(
        keep_last(
            cleaned.dropna(subset=_MESSAGE_KEY),
            _MESSAGE_KEY,
            ["score", "parent_id", "role", "text"],
        )
    )
    with short_lived() as persist_result:
        ancestor_tables, root_paths = _build_ancestor_tables(nodes)
        parents = nodes.select(
            "conv_id", F.col("parent_id").alias("message_id")
        ).distinct()
        leaves = root_paths.join(parents, _MESSAGE_KEY, "left_anti").select(
            *_MESSAGE_KEY,
            (F.col("total") / F.col("length")).alias("branch_score"),
            (F.col("length") - 1).alias("turn"),
        )
        order = [F.desc("branch_score"), F.desc("turn"), "message_id"]
        best_leaves = materialize(
            top_n_per_group(leaves, ["conv_id"], order, branches, "branch")
        )
        turns = persist_result(_paths_to_roots(best_leaves, ancestor_tables))
    return turns.join(nodes, _MESSAGE_KEY).select(
        "conv_id", "branch", "branch_score", "turn", "role", "text"
    )


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), text_or_empty("role"), text_or_empty("text")
    )
    numbered = turns.select(
        "conv_id", "role", "text", F.row_number().over(turn_window).alias("message_id")
    )
    return numbered.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def _build_ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return one ``ancestor`` table per distance ``2**k``, and the path totals of all messages that reach a root.

    ``length`` and ``total`` are the message count and score sum along the path, excluding the ancestor.
    """
    has_ancestor = F.col("ancestor").isNotNull()
    initial_columns = dict(
        zip(
            _POINTER_COLUMNS,
            (F.col("parent_id"), F.lit(1).cast("bigint"), F.col("score")),
        )
    )
    pointers = nodes.withColumns(initial_columns).select(
        *_MESSAGE_KEY, *_POINTER_COLUMNS
    )
    ancestor_tables = []
    root_paths = [pointers.filter(~has_ancestor)]
    prev_unresolved_count = None
    # In a tree, every iteration resolves at least one message to its root. No progress means only cycles remain.
    while (unresolved_count := pointers.filter(has_ancestor).count()) not in (
        0,
        prev_unresolved_count,
    ):
        ancestor_tables.append(pointers.filter(has_ancestor))
        pointers = materialize(_double_pointers(pointers))
        prev_unresolved_count = unresolved_count
        root_paths.append(pointers.filter(~has_ancestor & F.col("moved")).drop("moved"))
    return ancestor_tables, materialize(union_all(root_paths))


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Double each unresolved pointer and flag it as ``moved``. Keep resolved messages that may still be referenced."""
    join_keys = ["conv_id", "ancestor"]
    unresolved = pointers.filter(F.col("ancestor").isNotNull())
    targets = pointers.select(
        "conv_id",
        F.col("message_id").alias("ancestor"),
        F.struct(*_POINTER_COLUMNS).alias("above"),
    )
    targets = materialize(prefilter.bloom_filter_rows(targets, unresolved, join_keys))
    advanced = lookup_join(unresolved, targets, join_keys, "left").select(
        *_MESSAGE_KEY,
        "above.ancestor",
        (F.col("length") + F.coalesce("above.length", F.lit(0))).alias("length"),
        (F.col("total") + F.coalesce("above.total", F.lit(0.0))).alias("total"),
        F.lit(True).alias("moved"),
    )
    resolved = targets.filter(F.col("above.ancestor").isNull())
    return advanced.union(resolved.select(*join_keys, "above.*", F.lit(False)))


def _paths_to_roots(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return the leaves and all their ancestors with turn numbers. Each leaf is expanded from its longest pointer."""
    turn = F.col("turn")
    current_entry = F.struct("message_id", turn)
    ancestor_entry = F.struct(
        F.col("ancestor").alias("message_id"), (turn - F.col("length")).alias("turn")
    )
    turns = leaves.limit(0)
    for level in reversed(range(len(ancestor_tables))):
        turns = turns.unionByName(
            leaves.filter(turn.between(2**level, 2 ** (level + 1) - 1))
        )
        with_ancestors = turns.join(ancestor_tables[level], _MESSAGE_KEY, "left")
        turns = with_ancestors.select(
            "conv_id",
            "branch",
            "branch_score",
            F.inline(F.array(current_entry, ancestor_entry)),
        ).filter(turn >= 0)
    return turns.unionByName(leaves.filter(turn == 0))
