"""The model store: a directory of named models, each saved as a node table and a manifest.

Every save adds a numbered version, and the manifest is written last. Loading uses the latest
version that has a manifest, so an interrupted save leaves the previous model serving, and
superseded versions remain available.
"""

import json
from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.model.ensemble import MAX_NODES, InvalidModelError, Node, TreeEnsemble
from spindlewatch.schemas import FEATURES, MODEL_DEFAULT_SCHEMA, MODEL_NODE_SCHEMA
from spindlewatch.session import create_small_df
from spindlewatch.sources.locations import Location

CURRENT = "current"
CANDIDATE = "candidate"

_MANIFEST_FILE = "model.json"
_DEFAULT_BRANCHES_FILE = "default_branches.json"
_MODEL_DIR_PREFIX = "model-"


def model_to_df(
    spark: SparkSession, model: TreeEnsemble, name: str = CURRENT
) -> DataFrame:
    """Convert the model to a DataFrame with one row per node."""
    rows = ({"model_name": name, **node._asdict()} for node in model.nodes)
    return create_small_df(spark, rows, MODEL_NODE_SCHEMA)


def save_model(
    spark: SparkSession,
    model: TreeEnsemble,
    store_path: str,
    name: str = CURRENT,
    metadata: Mapping[str, object] | None = None,
) -> None:
    """Save `model` as the latest version of `name`, with `metadata` such as settings and metrics."""
    _save_version(
        model_to_df(spark, model, name), model, store_path, name, metadata or {}
    )


def copy_model(
    spark: SparkSession, source_path: str, store_path: str, name: str = CURRENT
) -> None:
    """Copy a model from another store or a node table. The model is loaded only for validation."""
    nodes_df = read_model_nodes(spark, source_path, name)
    model = load_model(spark, source_path, name)
    _save_version(nodes_df, model, store_path, name, {"imported_from": source_path})


def read_model_nodes(spark: SparkSession, path: str, name: str = CURRENT) -> DataFrame:
    """Read a model's raw nodes from a model store or a node table."""
    if _list_stored_names(spark, path):
        path = str(_version_dir(spark, path, name, None) / "nodes")
    return _read_nodes(spark, path, name)


def list_model_versions(
    spark: SparkSession, store_path: str, name: str = CURRENT
) -> list[int]:
    """List the fully saved versions of a model, oldest first."""
    if name not in _list_stored_names(spark, store_path):
        return []
    model_dir = _model_dir(spark, store_path, name)
    return sorted(
        int(entry)
        for entry in model_dir.names()
        if (model_dir / entry / _MANIFEST_FILE).exists()
    )


def read_model_manifest(
    spark: SparkSession,
    store_path: str,
    name: str = CURRENT,
    version: int | None = None,
) -> dict:
    """Read the manifest of a saved model."""
    return json.loads(
        (_version_dir(spark, store_path, name, version) / _MANIFEST_FILE).read_text()
    )


def load_model(
    spark: SparkSession, path: str, name: str = CURRENT, version: int | None = None
) -> TreeEnsemble:
    """Load and validate a model from a model store or a Parquet node table."""
    Location(spark, path).require("saved model")
    if not _list_stored_names(spark, path):
        return _load_from_node_table(spark, path, name)
    version_dir = _version_dir(spark, path, name, version)
    manifest = json.loads((version_dir / _MANIFEST_FILE).read_text())
    if tuple(manifest["features"]) != FEATURES:
        raise InvalidModelError(
            f"Model {name!r} expects other features: {manifest['features']}"
        )
    model = _load_from_node_table(spark, str(version_dir / "nodes"), name)
    if len(model.nodes) != manifest["nodes"]:
        raise InvalidModelError(
            f"Model {name!r} was saved with {manifest['nodes']} nodes"
        )
    if not (version_dir / _DEFAULT_BRANCHES_FILE).exists():
        return model
    defaults = json.loads((version_dir / _DEFAULT_BRANCHES_FILE).read_text())
    return TreeEnsemble(
        model.nodes, {(tree, node): left for tree, node, left in defaults}
    )


def load_model_with_defaults(
    spark: SparkSession, nodes_path: str, defaults_path: str, name: str = CURRENT
) -> TreeEnsemble:
    """Load a model whose default branches lie in a Parquet table of their own."""
    Location(spark, defaults_path).require("default branches")
    defaults_df = (
        spark.read.schema(MODEL_DEFAULT_SCHEMA)
        .parquet(defaults_path)
        .filter(F.col("model_name") == name)
    )
    rows = zip(*defaults_df.limit(MAX_NODES).toArrow().to_pydict().values())
    default_left = {(tree, node): left for _, tree, node, left in rows}
    return TreeEnsemble(load_model(spark, nodes_path, name).nodes, default_left)


def list_model_names(spark: SparkSession, path: str) -> list[str]:
    """List the model names in a model store or node table."""
    Location(spark, path).require("saved model")
    names = [
        n
        for n in _list_stored_names(spark, path)
        if list_model_versions(spark, path, n)
    ]
    if not names:
        nodes_df = spark.read.schema(MODEL_NODE_SCHEMA).parquet(path)
        names = [
            row.model_name for row in nodes_df.select("model_name").distinct().collect()
        ]
    return sorted(names)


def load_models(spark: SparkSession, path: str) -> dict[str, TreeEnsemble]:
    """Load all models from a model store or node table, keyed by name."""
    return {
        name: load_model(spark, path, name) for name in list_model_names(spark, path)
    }


def _save_version(
    nodes_df: DataFrame,
    model: TreeEnsemble,
    store_path: str,
    name: str,
    metadata: Mapping[str, object],
) -> None:
    model_dir = _model_dir(nodes_df.sparkSession, store_path, name)
    version_dir = model_dir / str(max(map(int, model_dir.names()), default=0) + 1)
    nodes_df.hint("rebalance").write.parquet(str(version_dir / "nodes"))
    if model.default_left is not None:
        defaults = [
            [*split, left] for split, left in sorted(model.default_left.items())
        ]
        (version_dir / _DEFAULT_BRANCHES_FILE).write_text(json.dumps(defaults))
    manifest = {**metadata, "features": FEATURES, "nodes": len(model.nodes)}
    (version_dir / _MANIFEST_FILE).write_text(json.dumps(manifest, indent=2))


def _read_nodes(spark: SparkSession, path: str, name: str) -> DataFrame:
    return (
        spark.read.schema(MODEL_NODE_SCHEMA)
        .parquet(path)
        .filter(F.col("model_name") == name)
    )


def _load_from_node_table(spark: SparkSession, path: str, name: str) -> TreeEnsemble:
    # Reading one node past the limit is enough for validation to reject an oversized model.
    table = (
        _read_nodes(spark, path, name)
        .select(*Node._fields)
        .limit(MAX_NODES + 1)
        .toArrow()
    )
    if not table.num_rows:
        raise FileNotFoundError(f"No model named {name!r} at {path}")
    return TreeEnsemble(map(Node, *table.to_pydict().values()))


def _list_stored_names(spark: SparkSession, store_path: str) -> list[str]:
    root = Location(spark, store_path)
    entries = [] if root.is_file() else root.names()
    return [
        unquote(entry.removeprefix(_MODEL_DIR_PREFIX))
        for entry in entries
        if entry.startswith(_MODEL_DIR_PREFIX)
    ]


def _model_dir(spark: SparkSession, store_path: str, name: str) -> Location:
    return Location(spark, store_path) / f"{_MODEL_DIR_PREFIX}{quote(name, safe='')}"


def _version_dir(
    spark: SparkSession, store_path: str, name: str, version: int | None
) -> Location:
    versions = [
        v for v in list_model_versions(spark, store_path, name) if version in (None, v)
    ]
    if not versions:
        raise FileNotFoundError(f"No model named {name!r} at {store_path}")
    return _model_dir(spark, store_path, name) / str(versions[-1])
