"""Applying the models stored in the catalogue to feature rows, with native expressions only.

A model is a JSON object with an ``intercept`` and either ``weights`` per feature or ``trees``. A tree
is a list of nodes, each either ``{"leaf": x}`` or a test ``{"feature", "split", "yes", "no",
"missing"}`` whose last three members are positions in that list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import is_true, let, sum_of, with_computed
from leadlink.operators import trees
from leadlink.operators.catalogue import (
    STRICT_JSON_OPTIONS,
    get_latest_entries,
    valid_json_or_null,
)
from leadlink.operators.features import FEATURES
from leadlink.operators.skew import MAX_BROADCAST_FILE_BYTES, broadcast_join_if_small
from leadlink.settings import (
    ALL_COUNTRIES,
    BOOSTED_MODEL_VERSION,
    LINEAR_MODEL_VERSION,
    MODEL_TYPES,
    validate_allowed_values,
)
from leadlink.sources import files

_MODEL_COLUMNS = ("threshold", "intercept", "weights", "trees", "leaf_sum")
# The columns that scoring works with, which no feature can be named after.
ADDED_COLUMNS = (*_MODEL_COLUMNS, "model_name", "match_prob", "predicted_label")

_TREES_SCHEMA = "array<array<struct<leaf: double, feature: string, split: double, yes: int, no: int, missing: int>>>"
_USES_TREES_BY_VERSION = {LINEAR_MODEL_VERSION: False, BOOSTED_MODEL_VERSION: True}


def load_models(
    catalogue: DataFrame,
    version: str,
    thresholds: Mapping[str, float] | None = None,
    plugins: Sequence[str] = (),
) -> DataFrame:
    """The usable model of that version for each name and type, ready for ``with_match_prob``.

    ``thresholds`` overrides the stored threshold per model type, and ``plugins`` are the features
    that the rows have beside the built-in ones. The linear version reads only weights and the
    boosted one only trees; any other reads its trees if it has some. An entry without a threshold,
    or whose text is not one JSON object with a numeric intercept, is left out. A tree that a walk
    could never leave fails the job.
    """
    validate_allowed_values("model type", thresholds or {}, MODEL_TYPES)
    threshold = F.col("threshold")
    for model_type, override in (thresholds or {}).items():
        threshold = F.when(
            F.col("model_type") == model_type, float(override)
        ).otherwise(threshold)
    entries = get_latest_entries(catalogue.filter(F.col("model_version") == version))
    features = (*FEATURES, *plugins)
    schema = f"intercept double, weights struct<{', '.join(f'{name}: double' for name in features)}>, trees {_TREES_SCHEMA}"
    reads_trees = F.lit(_USES_TREES_BY_VERSION.get(version, F.isnotnull("model.trees")))
    return (
        with_computed(
            entries,
            {
                "model": F.from_json(
                    valid_json_or_null("model_json"), schema, STRICT_JSON_OPTIONS
                )
            },
        )
        .filter(threshold.isNotNull() & F.isnotnull("model.intercept"))
        .select(
            *(
                "model_name",
                "model_type",
                threshold.alias("threshold"),
                "model.intercept",
            ),
            F.when(~reads_trees, F.col("model.weights")).alias("weights"),
            F.when(reads_trees, _parse_trees(features)).alias("trees"),
        )
    )


def with_match_prob(
    features: DataFrame, models: DataFrame, model_name: Column | str | None = None
) -> DataFrame:
    """Add ``match_prob`` and ``predicted_label``, dropping the rows that have no model.

    Each row is scored by the model named after its country, unless ``model_name`` forces another.
    Trees are compiled into the plan. Only a catalogue too large for that is joined to the rows and walked.
    """
    names = tuple(models.schema["weights"].dataType.names)
    leaf_sum = None
    if files.fit_within_size(
        features.sparkSession, models.inputFiles(), MAX_BROADCAST_FILE_BYTES
    ):
        leaf_sum = trees.compile_leaf_sum(
            models.filter(F.isnotnull("trees")).collect(), names
        )
    if leaf_sum is None:
        leaf_sum = _interpreted_leaf_sum(names)
    else:
        models = models.drop("trees")
    named = features.withColumn(
        "model_name", F.col("country_iso") if model_name is None else F.lit(model_name)
    )
    with_model = broadcast_join_if_small(
        named, models, ["model_name", "model_type"], "inner"
    ).withColumn("leaf_sum", leaf_sum)
    scored = with_computed(with_model, {"match_prob": _match_prob(names)})
    label = (F.col("match_prob") >= F.col("threshold")).cast("int")
    return scored.withColumn("predicted_label", label).drop(*_MODEL_COLUMNS)


def predict(
    features: DataFrame, models: DataFrame, model_name: Column | str | None = None
) -> DataFrame:
    """Rows of the matched table, where ``prob`` is the probability of the predicted label."""
    prob = F.when(F.col("predicted_label") == 1, F.col("match_prob")).otherwise(
        1 - F.col("match_prob")
    )
    return with_match_prob(features, models, model_name).select(
        "left_row_id",
        "right_row_id",
        "model_name",
        "model_type",
        "predicted_label",
        prob.alias("prob"),
    )


def predict_with_fallback(features: DataFrame, models: DataFrame) -> DataFrame:
    """``predictions`` in which a country without a model of its own gets the one for all countries."""
    own = models.select(
        F.col("model_name").alias("country_iso"),
        "model_type",
        F.col("model_name").alias("own"),
    )
    named = broadcast_join_if_small(features, own, ["country_iso", "model_type"])
    return predict(named, models, F.coalesce("own", F.lit(ALL_COUNTRIES)))


@cache
def _match_prob(features: tuple[str, ...]) -> Column:
    linear = sum_of(
        F.coalesce(F.col(f"weights.{name}") * F.col(name), F.lit(0.0))
        for name in features
    )
    return 1 / (1 + F.exp(-(F.col("intercept") + linear + F.col("leaf_sum"))))


@cache
def _interpreted_leaf_sum(features: tuple[str, ...]) -> Column:
    values = F.array(*features).cast("array<double>")
    boosted = let(
        values,
        lambda known: F.aggregate(
            "trees", F.lit(0.0), lambda z, tree: z + _evaluate_tree(tree, known)
        ),
    )
    return F.when(F.isnull("trees"), 0.0).otherwise(boosted)


def _evaluate_tree(tree: Column, values: Column) -> Column:
    def descend(node: Column, _level: Column) -> Column:
        below = F.get(values, node["feature"]) < node["split"]
        branch = (
            F.when(below, node["yes"])
            .when(~below, node["no"])
            .otherwise(node["missing"])
        )
        return F.when(node["leaf"].isNull(), F.get(tree["nodes"], branch)).otherwise(
            node
        )

    return F.aggregate(tree["levels"], F.get(tree["nodes"], 0), descend)["leaf"]


@cache
def _parse_trees(features: tuple[str, ...]) -> Column:
    """Each tree, checked, with features as positions in ``features`` and one entry per level of tests."""

    def branches(node: Column) -> Column:
        return F.when(
            node["leaf"].isNull(), F.array(node["yes"], node["no"], node["missing"])
        ).otherwise(F.array())

    def checked(nodes: Column) -> Column:
        positions = F.transform(nodes, lambda _node, position: position)

        def step(walk: Column, _position: Column) -> Column:
            reached = F.array_distinct(
                F.flatten(
                    F.transform(walk["at"], lambda at: branches(F.get(nodes, at)))
                )
            )
            return F.struct(
                reached.alias("at"),
                (walk["depth"] + F.sign(F.size(reached)).cast("int")).alias("depth"),
            )

        def compiled(walk: Column) -> Column:
            slots = F.lit(list(features))
            numbered = F.transform(
                nodes,
                lambda node: node.withField(
                    "feature", F.array_position(slots, node["feature"]).cast("int") - 1
                ),
            )
            tree = F.struct(
                numbered.alias("nodes"),
                F.array_repeat(F.lit(0), walk["depth"]).alias("levels"),
            )
            return F.when(F.size(walk["at"]) > 0, refuse("a cycle")).otherwise(tree)

        targets = F.array_append(F.flatten(F.transform(nodes, branches)), 0)
        all_exist = is_true(F.size(F.array_except(targets, positions)) == 0)
        # Without a cycle, walks from all nodes have ended after as many steps as there are nodes.
        walked = F.aggregate(
            positions,
            F.struct(positions.alias("at"), F.lit(0).alias("depth")),
            step,
            compiled,
        )
        return F.when(all_exist, walked).otherwise(
            refuse("a position that does not exist")
        )

    def refuse(flaw: str) -> Column:
        return F.raise_error(
            F.format_string(f"catalogue entry %s has a tree with {flaw}", "entry_id")
        )

    return F.transform("model.trees", checked)
