"""Convert trees to an MLlib model via its saved format, which is much faster than building each node in the JVM."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from featureworks.sources import files
from featureworks.sources.workspace import Scratch

_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": pa.list_(pa.float64()),
        "numCategories": pa.int32(),
    }
)
_NODE_TYPE = pa.struct(
    {
        "id": pa.int32(),
        "prediction": pa.float64(),
        "impurity": pa.float64(),
        "impurityStats": pa.list_(pa.float64()),
        "rawCount": pa.int64(),
        "gain": pa.float64(),
        "leftChild": pa.int32(),
        "rightChild": pa.int32(),
        "split": _SPLIT_TYPE,
    }
)


def node_record(
    place: int,
    prediction: float,
    impurity: float,
    impurity_stats: Sequence[float],
    rows: int,
    gain: float = -1.0,
    left: int = -1,
    feature: int = -1,
    rule: Sequence[float] = (),
    codes: int = -1,
) -> dict:
    """Build the MLlib record for a leaf or internal node with ID ``place``. Children come after their parent.

    ``rule`` holds the split threshold or, for a feature with ``codes`` categories, the categories that go left.
    """
    return {
        "id": place,
        "prediction": prediction,
        "impurity": impurity,
        "impurityStats": impurity_stats,
        "rawCount": rows,
        "gain": gain,
        "leftChild": left,
        "rightChild": left + (left >= 0),
        "split": {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": rule,
            "numCategories": codes,
        },
    }


def build_mllib_model(
    model_class: type[Model],
    trees: Iterable[Iterable[dict]],
    weights: Sequence[float],
    impurity: str,
    **sizes: int,
) -> Model:
    """Build a ``model_class`` ensemble from each tree's ``node_record``s.

    ``sizes`` are MLlib metadata fields, such as ``numFeatures``.
    """
    spark = SparkSession.active()
    tree_metadata: dict[str, Any] = {
        "class": _jvm_class_name(
            DecisionTreeRegressionModel
            if impurity == "variance"
            else DecisionTreeClassificationModel
        ),
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": model_class.__name__,
        "paramMap": {"impurity": impurity},
        "defaultParamMap": {},
    }
    tree_ids, nodes = zip(
        *[(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    )
    tables = {
        "data": {
            "treeID": pa.array(tree_ids, pa.int32()),
            "nodeData": pa.array(nodes, _NODE_TYPE),
        },
        "treesMetadata": {
            "treeID": pa.array(range(len(weights)), pa.int32()),
            "metadata": [json.dumps(tree_metadata)] * len(weights),
            "weights": weights,
        },
    }
    with Scratch(spark) as scratch:
        path = scratch.new_path()
        metadata = (
            tree_metadata
            | sizes
            | {"class": _jvm_class_name(model_class), "numTrees": len(weights)}
        )
        files.write_bytes(
            spark, f"{path}/metadata/part-00000", json.dumps(metadata).encode()
        )
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), buffer := pa.BufferOutputStream())
            files.write_bytes(
                spark,
                f"{path}/{name}/part-00000.parquet",
                buffer.getvalue().to_pybytes(),
            )
        return model_class.load(path)


def _jvm_class_name(model_class: type[Model]) -> str:
    return f"{model_class.__module__}.{model_class.__name__}".replace(
        "pyspark", "org.apache.spark"
    )
