"""Boosted trees as arrays: scored in batches, saved and read in MLlib's format.

Loading MLlib's own model and scoring with it takes seconds for some hundred
trees, however few the rows. Here each node is applied to a whole batch of
rows at once.
The folder written by :meth:`BoostedTrees.save` is that of an MLlib
``GBTClassificationModel`` and can be loaded as such.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderlens.models.preprocessing import PreprocessorModel
from orderlens.session import new_run_dir, write_text

NODES = "tree int, id int, value double, weight double, gain double, left int, right int, feature int, threshold double"


class BoostedTrees:
    """Fitted trees (``nodes`` as in ``NODES``, ids from 0 in each tree), the factor of each tree and the size of the design."""

    def __init__(self, nodes: pd.DataFrame, factors: np.ndarray, features: int, max_depth: int):
        self.nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
        self.factors, self.numFeatures, self.max_depth = factors, features, max_depth
        self._walks: dict[tuple, _Walk] = {}

    @property
    def getNumTrees(self) -> int:
        return len(self.factors)

    @property
    def toDebugString(self) -> str:
        return self.to_mllib().toDebugString

    def to_mllib(self) -> GBTClassificationModel:
        path = new_run_dir(SparkSession.active(), "boosted-trees")
        self.save(path)
        return GBTClassificationModel.load(path)

    def probability(self, prep: PreprocessorModel) -> Column:
        """The probability of late delivery of rows with the input columns of ``prep``."""
        if not prep.output_names:
            raise ValueError("no usable feature: every column is empty on the fit rows")
        shape = len(prep.numeric), *[len(prep.encoded_levels(c)) for c in prep.categorical]
        if shape not in self._walks:
            self._walks[shape] = _Walk(self, shape[0], list(shape[1:]))
        walk = self._walks[shape]

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            return pd.Series(1.0 / (1.0 + np.exp(-2.0 * walk.margins([c.to_numpy() for c in columns]))))

        return score(*prep.compact_columns())

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        inner, w, v = F.col("left") >= 0, F.col("weight"), F.col("value")
        split = F.struct(
            F.col("feature").alias("featureIndex"),
            F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        )
        # The nodes of one model.
        spark.createDataFrame(self.nodes, NODES).coalesce(1).select(F.col("tree").alias("treeID"), F.struct(
            "id", v.alias("prediction"), F.lit(0.0).alias("impurity"), F.array(w, w * v, w * v * v).alias("impurityStats"),
            F.ceil(w).cast("long").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
            split.alias("split"),
        ).alias("nodeData")).write.parquet(f"{path}/data")

        def about(kind: str, **more) -> str:
            return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                               "uid": kind.split(".")[-1], "defaultParamMap": {},
                               "paramMap": {"maxDepth": self.max_depth, "impurity": "variance"}, **more})

        trees = pd.DataFrame({"_1": np.arange(len(self.factors)), "_2": about("regression.DecisionTreeRegressionModel"), "_3": self.factors})
        spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        write_text(spark, f"{path}/metadata/part-00000", about(
            "classification.GBTClassificationModel", numFeatures=self.numFeatures, numTrees=len(self.factors)))

    @staticmethod
    def load(path: str) -> "BoostedTrees":
        spark = SparkSession.active()
        about = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        n = F.col("nodeData")
        nodes = spark.read.parquet(f"{path}/data").select(
            F.col("treeID").alias("tree"), n.id.alias("id"), n.prediction.alias("value"), n.impurityStats[0].alias("weight"),
            n.gain.alias("gain"), n.leftChild.alias("left"), n.rightChild.alias("right"), n.split.featureIndex.alias("feature"),
            F.coalesce(F.get(n.split.leftCategoriesOrThreshold, F.lit(0)), F.lit(0.0)).alias("threshold")).toPandas()
        factors = spark.read.parquet(f"{path}/treesMetadata").select("_1", "_3").toPandas().sort_values("_1")["_3"].to_numpy()
        depth = (about["defaultParamMap"] | about["paramMap"])["maxDepth"]
        return BoostedTrees(nodes, factors, about["numFeatures"], depth)


class _Walk:
    """What a task needs to score rows.

    A feature's value counts as the number of its thresholds below it, so that
    a few bytes per row stand for the design. Each node then is a handful of
    operations on whole columns of bytes, which the processor does for many
    rows at once.
    """

    def __init__(self, trees: BoostedTrees, numeric: int, levels: list[int]):
        nodes = trees.nodes
        inner, feature, threshold = nodes["left"].to_numpy() >= 0, nodes["feature"].to_numpy(), nodes["threshold"].to_numpy()
        self.thresholds = [np.unique(threshold[inner & (feature == f)]) for f in range(numeric)]
        # Per design feature: its input column and, for one of a level, the code of that.
        source = [(f, None) for f in range(numeric)] + [(numeric + c, k) for c, n in enumerate(levels) for k in range(n)]
        at = np.zeros(len(nodes), int)
        for f, (column, level) in enumerate(source):
            here = inner & (feature == f)
            at[here] = np.searchsorted(self.thresholds[column], threshold[here]) if level is None else level
        # Lists, as single elements of arrays are slow to read.
        held = [x.tolist() for x in (nodes["left"].to_numpy(), nodes["right"].to_numpy(), feature, at)]
        starts = np.searchsorted(nodes["tree"].to_numpy(), np.arange(len(trees.factors) + 1)).tolist()
        values = nodes["value"].to_numpy()
        self.trees = [self._tree(start, *held, source, values[start:end] * factor)
                      for start, end, factor in zip(starts, starts[1:], trees.factors)]

    @staticmethod
    def _tree(start: int, left: list[int], right: list[int], feature: list[int], at: list[int], source: list[tuple],
              values: np.ndarray) -> tuple:
        """The root and the values of the leaves. A node is the number of a leaf, or input column, whether it asks for a level,
        that level or the position of the threshold, and the nodes to the left and right."""
        leaves = []

        def node(i: int):
            k = start + i
            if left[k] < 0:
                leaves.append(i)
                return len(leaves) - 1
            column, level = source[feature[k]]
            return column, level is not None, at[k], node(left[k]), node(right[k])

        return node(0), values[leaves]

    def margins(self, columns: list[np.ndarray]) -> np.ndarray:
        """Half the log odds per row; ``columns`` as in :meth:`PreprocessorModel.compact_columns`."""
        numeric = len(self.thresholds)
        codes = [np.searchsorted(edges, x) for edges, x in zip(self.thresholds, columns)] + list(columns[numeric:])
        codes = [c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in codes]
        out = np.zeros(len(columns[0]))
        for root, values in self.trees:
            out += values.take(_leaf(root, codes, np.min_scalar_type(len(values)).type))
        return out


def _leaf(node: tuple | int, codes: list[np.ndarray], kind: type) -> np.ndarray:
    """The number of the leaf that each row comes to, as unsigned integers of ``kind``."""
    if isinstance(node, int):
        return kind(node)
    column, is_level, at, left, right = node
    goes_right = codes[column] == at if is_level else codes[column] > at
    # All bits are set where a row goes right, and none elsewhere.
    mask = np.negative(goes_right.astype(kind))
    left, right = _leaf(left, codes, kind), _leaf(right, codes, kind)
    return left ^ ((left ^ right) & mask)
