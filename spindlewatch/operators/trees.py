"""Reports on node tables: decision paths, leaf rules and per-tree statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.schemas import INT

_TREE_KEY = ("model_name", "tree_no")


def with_paths(nodes: DataFrame) -> DataFrame:
    """Add each node's `path`: its ancestor splits, ordered from parent to root.

    Each step holds the split's `node_no`, `feature_index` and `threshold`, the branch taken
    (`goes_left`), and that branch's `fraction` of the split's cover. Each tree is collected into
    one row, whose size is bounded by tree depth rather than data volume.
    """
    splits = F.filter("nodes", lambda node: node["feature_index"] >= 0)
    parent_of = F.map_from_arrays(
        F.concat(splits["left_no"], splits["right_no"]), F.concat(splits, splits)
    )
    trees = nodes.groupBy(*_TREE_KEY).agg(
        F.collect_list(F.struct(*nodes.columns)).alias("nodes")
    )

    def append_parent(lineage: Column, _: Column) -> Column:
        parent = F.try_element_at("parent_of", F.element_at(lineage, -1)["node_no"])
        return F.when(parent.isNull(), lineage).otherwise(
            F.concat(lineage, F.array(parent))
        )

    def build_step(child: Column, parent: Column) -> Column:
        return F.struct(
            *[
                parent[name].alias(name)
                for name in ("node_no", "feature_index", "threshold")
            ],
            (child["node_no"] == parent["left_no"]).alias("goes_left"),
            (child["cover"] / parent["cover"]).alias("fraction"),
        )

    # The split count bounds the path length, so one iteration per split always reaches the root.
    initial_lineage = F.array("node").cast(f"array<{nodes.schema.simpleString()}>")
    lineage = F.aggregate("splits", initial_lineage, append_parent)
    with_lineage = (
        trees.withColumns({"parent_of": parent_of, "splits": splits["node_no"]})
        .withColumn("node", F.explode("nodes"))
        .select("node.*", lineage.alias("lineage"))
    )
    children, parents = (
        F.slice("lineage", start, F.size("lineage") - 1) for start in (1, 2)
    )
    return with_lineage.select(
        *nodes.columns, F.zip_with(children, parents, build_step).alias("path")
    )


def extract_leaf_rules(nodes: DataFrame) -> DataFrame:
    """Return the bounds and cover fraction for each leaf and each feature tested on its path.

    A row reaches a leaf exactly when `lower_bound < feature <= upper_bound` holds for all the
    leaf's rules. `base_value` is the model's margin when no feature is known.
    """
    is_leaf = F.col("feature_index") < 0
    steps = (
        with_paths(nodes).filter(is_leaf).withColumn("step", F.explode_outer("path"))
    )
    step = F.col("step")
    rules = steps.groupBy(*_TREE_KEY, "node_no", "step.feature_index").agg(
        F.max(F.when(~step["goes_left"], step["threshold"])).alias("lower_bound"),
        F.min(F.when(step["goes_left"], step["threshold"])).alias("upper_bound"),
        F.product(step["fraction"]).alias("cover_fraction"),
        F.max("leaf_value").alias("leaf_value"),
    )
    base_values = (
        nodes.filter(is_leaf)
        .groupBy(*_TREE_KEY)
        .agg(_expected_value(F.lit(True)))
        .groupBy("model_name")
        .agg(F.sum("expected_value").alias("base_value"))
    )
    return rules.filter(F.isnotnull("cover_fraction")).join(base_values, "model_name")


def describe_trees(nodes: DataFrame) -> DataFrame:
    """Return each tree's size, depth, and the range and cover-weighted mean of its leaf values."""
    is_leaf = F.col("feature_index") < 0
    leaf_value = F.when(is_leaf, F.col("leaf_value"))
    return (
        with_paths(nodes)
        .groupBy(*_TREE_KEY)
        .agg(
            F.count("*").cast(INT).alias("nodes"),
            F.count_if(is_leaf).cast(INT).alias("leaves"),
            F.max(F.size("path")).alias("depth"),
            F.size(F.collect_set(F.when(~is_leaf, F.col("feature_index")))).alias(
                "features_used"
            ),
            F.max(F.when(F.col("node_no") == 0, F.col("cover"))).alias("root_cover"),
            F.min(leaf_value).alias("min_leaf"),
            F.max(leaf_value).alias("max_leaf"),
            _expected_value(is_leaf),
        )
    )


def _expected_value(is_leaf: Column) -> Column:
    cover = F.when(is_leaf, F.col("cover"))
    return (F.sum(cover * F.col("leaf_value")) / F.sum(cover)).alias("expected_value")
