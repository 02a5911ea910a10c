"""Tree models in their interchange format: a table of ``(tree_id, model_name, nodes)``.

``nodes`` lists a tree's nodes, root first, as structs of ``feature``, ``threshold``, ``left_child``, ``right_child``
and the training weight of each class, ``weight0`` and ``weight1``. For a leaf, all fields but the weights are null.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.models.base import BROADCAST_MODEL_BYTES
from riskframe.models.spark_ml import MlClassifier
from riskframe.models.trees import (
    LEAF,
    NODE_BYTES,
    Forest,
    ShardedForest,
    TreeModel,
    Trees,
    fetch_forests_within_budget,
)
from riskframe.schema import FEATURES
from riskframe.sources.storage import exists, unique_temp_path

MAX_MODELS = 10_000


def _node_weight(node: str) -> str:
    return f"({node}.weight0 + {node}.weight1)"


def _default_rate(node: str) -> str:
    return f"({node}.weight1 / {_node_weight(node)})"


def _gini_gain(node: str) -> str:
    """Return SQL for a node's weighted Gini impurity decrease, in a form that rounding cannot make negative."""
    left = f"nodes[{node}.left_child]"
    right = f"nodes[{node}.right_child]"
    rate_diff = f"{_default_rate(left)} - {_default_rate(right)}"
    return f"2 * {_node_weight(left)} * ({_node_weight(right)} / {_node_weight(node)}) * pow({rate_diff}, 2)"


def load_forests(
    trees_df: DataFrame, broadcast_bytes: int = BROADCAST_MODEL_BYTES
) -> dict[str, TreeModel]:
    """Load every model in the table, keyed by name. Models larger than ``broadcast_bytes`` stay distributed."""
    models = (
        trees_df.selectExpr(
            "model_name", "posexplode(nodes.feature) AS (place, feature)"
        )
        .groupBy("model_name")
        .agg(
            *map(
                F.expr,
                (
                    "count_if(place = 0) AS n_trees",
                    "count(*) AS n_nodes",
                    "collect_set(feature) AS used",
                ),
            )
        )
        .orderBy("model_name")
        .take(MAX_MODELS + 1)
    )
    if len(models) > MAX_MODELS:
        raise ValueError(
            f"More than {MAX_MODELS} models; filter the table to those that are needed together."
        )
    if not models:
        return {}
    # Models without splits use no features, but scoring still needs a non-empty feature vector.
    features = sorted({feature for model in models for feature in model.used}) or [
        FEATURES[0]
    ]
    pieces = trees_df.withColumns(
        {
            "model": F.array_position(
                F.lit([model.model_name for model in models]), F.col("model_name")
            )
            - 1,
            "features": F.lit(features),
        }
    ).selectExpr(
        "model",
        "tree_id AS piece",
        f"transform(nodes, n -> smallint(coalesce(array_position(features, n.feature) - 1, {LEAF}))) AS feature",
        "transform(nodes, n -> coalesce(n.threshold, 0D)) AS threshold",
        "transform(nodes, (n, place) -> coalesce(n.left_child, place)) AS left",
        "transform(nodes, (n, place) -> coalesce(n.right_child, place)) AS right",
        f"transform(nodes, n -> {_node_weight('n')}) AS cover",
        f"transform(nodes, n -> {_default_rate('n')}) AS value",
        f"transform(nodes, n -> float(coalesce({_gini_gain('n')}, 0))) AS gain",
    )
    collected = fetch_forests_within_budget(
        pieces,
        {model_id: model.n_nodes for model_id, model in enumerate(models)},
        broadcast_bytes,
    )

    def build_model(model_id: int, n_trees: int, n_nodes: int) -> TreeModel:
        if model_id in collected:
            return Forest(features, n_trees, Trees.from_table(collected[model_id]))
        n_bundles = math.ceil(
            4 * n_nodes * NODE_BYTES / max(broadcast_bytes, NODE_BYTES)
        )
        model_df = pieces.where(f"model = {model_id}").withColumn(
            "bundle", F.expr(f"pmod(xxhash64(piece), {n_bundles})")
        )
        bundles = [
            bundle for (bundle,) in model_df.select("bundle").distinct().collect()
        ]
        routing_df = trees_df.sparkSession.createDataFrame(
            pa.table(Trees.lone_leaves(bundles).to_columns())
        )
        return ShardedForest(features, n_trees, model_df.drop("model"), [routing_df])

    return {
        model.model_name: build_model(model_id, model.n_trees, model.n_nodes)
        for model_id, model in enumerate(models)
    }


def load_forest(trees_df: DataFrame, name: str) -> TreeModel:
    """Load the model whose name exactly matches ``name``."""
    models = load_forests(trees_df.where(F.col("model_name") == name))
    if not models:
        known_names = [
            model_name
            for (model_name,) in trees_df.select("model_name")
            .distinct()
            .orderBy("model_name")
            .take(20)
        ]
        raise KeyError(
            f"No stored model is named {name!r}; the names begin with {known_names}."
        )
    return models[name]


def extract_forest_trees(
    spark: SparkSession, forest: MlClassifier, class_weights: Sequence[float]
) -> DataFrame:
    """Extract ``(tree_id, nodes)`` from the saved node table of a Spark ML random forest with ``ordered`` inputs.

    Spark ML computes a right child's weights by subtraction. They are rounded to integer multiples of
    ``class_weights`` here, so that a class with no samples at a node has a weight of exactly 0.
    """
    forest.model.save(model_path := unique_temp_path(spark, "forest"))
    is_internal = F.col("leftChild") >= 0
    split_fields = {
        "feature": F.get(F.lit(forest.features), F.col("split.featureIndex")),
        "threshold": F.get("split.leftCategoriesOrThreshold", 0),
        "left_child": F.col("leftChild"),
        "right_child": F.col("rightChild"),
    }
    class_counts = [
        F.zeroifnull(
            F.round(F.try_divide(F.get("impurityStats", c), F.lit(class_weights[c])))
        )
        for c in (0, 1)
    ]
    node = F.struct(
        *(
            F.when(is_internal, column).alias(name)
            for name, column in split_fields.items()
        ),
        *(
            (F.abs(class_counts[c]) * class_weights[c]).alias(f"weight{c}")
            for c in (0, 1)
        ),
    )
    return (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr("bigint(treeID + 1) AS tree_id", "nodeData.*")
        .groupBy("tree_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))[
                "node"
            ].alias("nodes")
        )
    )


def publish_model(trees_df: DataFrame, name: str, path: str) -> DataFrame:
    """Insert or replace model ``name`` in the table at ``path``, offsetting its tree IDs past the other models'.

    Each model has its own partition, so the others are not rewritten. Returns the published rows.
    """
    spark = trees_df.sparkSession
    is_target_model = F.col("model_name") == name
    max_id = (
        spark.read.parquet(path)
        .where(~is_target_model)
        .agg(F.max("tree_id"))
        .first()[0]
        if exists(spark, path)
        else 0
    )
    model_df = trees_df.select(
        (F.col("tree_id") + (max_id or 0)).alias("tree_id"),
        F.lit(name).alias("model_name"),
        "nodes",
    )
    # Partition by a hash: raw partition values would not distinguish names such as "1", "01" and "1 ".
    output_df = model_df.withColumn(
        "folder", F.concat(F.lit("model-"), F.md5("model_name"))
    )
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="folder"
    )
    return spark.read.parquet(path).where(is_target_model).select(*model_df.columns)


def feature_importance(trees_df: DataFrame) -> DataFrame:
    """Compute each used feature's share of a tree's Gini gain, averaged over the model's trees with positive gain."""
    tree_window = Window.partitionBy("model_name", "tree_id")
    model_window = Window.partitionBy("model_name")
    is_tree_representative = (F.col("tree_gain") > 0) & (
        F.col("feature") == F.min("feature").over(tree_window)
    )
    mean_share = F.try_divide("shares", F.sum("n_trees").over(model_window))
    return (
        trees_df.selectExpr(
            "model_name",
            "tree_id",
            f"inline(transform(nodes, n -> struct(n.feature, {_gini_gain('n')} AS gain)))",
        )
        .where("feature IS NOT NULL")
        .groupBy("model_name", "tree_id", "feature")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("tree_gain", F.sum("gain").over(tree_window))
        .withColumn("stands_for_tree", is_tree_representative)
        .groupBy("model_name", "feature")
        .agg(
            F.sum(F.try_divide("gain", "tree_gain")).alias("shares"),
            F.count_if("stands_for_tree").alias("n_trees"),
        )
        .select(
            "model_name",
            "feature",
            F.coalesce(mean_share, F.lit(0.0)).alias("importance"),
        )
        .withColumn(
            "importance_rank",
            F.rank().over(model_window.orderBy(F.round("importance", 9).desc())),
        )
    )
