"""Compile boosted trees into nested CASE expressions, from which Spark generates plain branching code.

Trees are expected as returned by ``scoring.load_models``: checked for cycles, with features as indices.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Planning and compilation scale with the total split count across all models, and recurse once per tree level.
MAX_COMPILED_TESTS = 20_000
MAX_COMPILED_DEPTH = 32


def compile_leaf_sum(models: Sequence[Row], features: Sequence[str]) -> Column | None:
    """Build an expression that sums a row's leaf values over the trees for its ``model_name`` and ``model_type``.

    It evaluates to 0 for models not in ``models``. Returns None if the trees exceed the split count or depth limit.
    """
    trees = [tree for model in models for tree in model.trees]
    if not trees:
        return F.lit(0.0)
    if (
        any(len(tree.levels) > MAX_COMPILED_DEPTH for tree in trees)
        or sum(map(_count_splits, trees)) > MAX_COMPILED_TESTS
    ):
        return None
    # Whole-stage codegen would emit one Java method too large to JIT-compile. reflect() has no codegen support, so
    # placing it in an unreachable branch makes Spark compile the expression separately, into small methods.
    # The condition references no column, because the optimizer would remove the branch if that column were constant.
    leaf_sum = F.when(
        F.spark_partition_id() < 0,
        F.expr("double(reflect('java.lang.Integer', 'signum', 0))"),
    )
    for model in models:
        matches_model = (F.col("model_name") == model.model_name) & (
            F.col("model_type") == model.model_type
        )
        leaf_sum = leaf_sum.when(
            matches_model,
            F.expr(
                _balanced_sum_sql(
                    [_node_to_sql(tree.nodes, 0, features) for tree in model.trees]
                )
            ),
        )
    return leaf_sum.otherwise(0.0)


def _get_child_positions(node: Row) -> set[int]:
    """Return the reachable child indices. An unknown feature or null split value always takes the missing branch."""
    if node.leaf is not None:
        return set()
    has_valid_split = (
        node.split is not None and node.feature is not None and node.feature >= 0
    )
    return {node.yes, node.no, node.missing} if has_valid_split else {node.missing}


def _count_splits(tree: Row) -> int:
    """Count the splits in the generated SQL (at least 1), where a shared node is inlined under each parent."""

    @cache
    def count_subtree_splits(index: int) -> int:
        children = _get_child_positions(tree.nodes[index])
        return bool(children) + sum(map(count_subtree_splits, children))

    return count_subtree_splits(0) or 1


def _node_to_sql(nodes: Sequence[Row], index: int, features: Sequence[str]) -> str:
    node = nodes[index]
    child_sql = {
        child: _node_to_sql(nodes, child, features)
        for child in _get_child_positions(node)
    }
    if len(child_sql) < 2:
        return child_sql[node.missing] if child_sql else _double_literal(node.leaf)
    feature_col = f"`{features[node.feature]}`"
    threshold = _double_literal(node.split)
    conditions = {
        node.yes: f"{feature_col} < {threshold}",
        node.no: f"{feature_col} >= {threshold}",
    }
    if node.yes == node.no:
        conditions = {node.yes: f"{feature_col} IS NOT NULL"}
    when_clauses = " ".join(
        f"WHEN {condition} THEN {child_sql[child]}"
        for child, condition in conditions.items()
        if child != node.missing
    )
    return f"CASE {when_clauses} ELSE {child_sql[node.missing]} END"


def _double_literal(value: float) -> str:
    return f"{value!r}D" if abs(value) < float("inf") else f"double('{value}')"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum the SQL terms as a balanced binary tree to keep the expression shallow."""
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    return f"({_balanced_sum_sql(terms[: len(terms) // 2])} + {_balanced_sum_sql(terms[len(terms) // 2 :])})"
