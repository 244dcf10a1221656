"""A trained risk model bundle: fitted stages plus name and alert threshold.

A bundle is one or more members, each a preprocessing model, a boosted-tree
model and optionally an isotonic calibrator; its risk is the mean of the
members' (calibrated) probabilities of late delivery. Bundles are saved as
a folder of MLlib model folders and a JSON manifest.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models.preprocessing import PreprocessorModel
from orderlens.models.trees import BoostedTrees
from orderlens.session import is_directory, list_names, path_exists, read_text, write_text

KIND = "orderlens-risk-bundle"
VERSION = 2
SAVED = "saved-"
RISK = "late_delivery_risk"


@dataclass
class Member:
    prep: PreprocessorModel
    model: BoostedTrees | LogisticRegressionModel
    calibrator: IsotonicRegressionModel | None = None

    def raw_probability(self, df: DataFrame, out: str) -> DataFrame:
        if isinstance(self.model, BoostedTrees):
            return df.select("*", self.model.probability(self.prep).alias(out))
        feats = self.prep.transform(df)
        m = self.model.copy()
        m.setFeaturesCol(self.prep.output_col)
        m.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
        scored = m.transform(feats)
        return scored.select(*df.columns, vector_to_array("_prob")[1].alias(out))

    def probability(self, df: DataFrame, out: str) -> DataFrame:
        if self.calibrator is None:
            return self.raw_probability(df, out)
        raw = self.raw_probability(df, "_uncal")
        cal = self.calibrator.copy()
        cal.setFeaturesCol("_uncal").setPredictionCol(out)
        return cal.transform(raw).drop("_uncal")


@dataclass
class RiskBundle:
    model_name: str
    threshold: float
    calibrated: bool
    members: list[Member]
    info: dict = field(default_factory=dict)

    def score(self, df: DataFrame, risk: str = RISK, flag: str | None = "predicted_late") -> DataFrame:
        """Append the probability of late delivery (and the alert flag at risk >= threshold).

        Each row's score depends only on that row.
        """
        out = df
        names = []
        for i, member in enumerate(self.members):
            name = f"_risk_{i}"
            out = member.probability(out, name)
            names.append(name)
        mean = sum((F.col(n) for n in names[1:]), F.col(names[0])) / float(len(names))
        clipped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), mean))
        out = out.select(*df.columns, clipped.alias(risk))
        if flag:
            out = out.withColumn(flag, (F.col(risk) >= F.lit(float(self.threshold))).cast("int"))
        return out

    # ------------------------------------------------------------ persistence

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the bundle to ``path`` (parent folders created, an older bundle replaced).

        The models go to a folder of their own under ``path`` and the
        manifest, written last, points there. A save that stops halfway
        leaves the older bundle in force, or no bundle.
        """
        path = path.rstrip("/")
        if path_exists(spark, path) and not (is_bundle(spark, path) or is_unfinished(spark, path)):
            raise ValueError(f"{path} exists and is not a model bundle; nothing was overwritten")
        folder = f"{SAVED}{uuid.uuid4().hex[:12]}"

        def save_member(i: int, m: Member) -> None:
            base = f"{path}/{folder}/member_{i}"
            m.model.save(f"{base}/model")
            write_text(spark, f"{base}/prep.json", m.prep.to_json())
            if m.calibrator is not None:
                m.calibrator.save(f"{base}/calibrator")

        with ThreadPoolExecutor(max_workers=len(self.members)) as pool:
            list(pool.map(save_member, range(len(self.members)), self.members))
        manifest = {
            "kind": KIND, "version": VERSION, "model_name": self.model_name, "threshold": self.threshold,
            "calibrated": self.calibrated, "members": len(self.members), "folder": folder,
            "learner": type(self.members[0].model).__name__, "info": self.info,
        }
        write_text(spark, f"{path}/manifest.json", json.dumps(manifest, sort_keys=True))
        return path


def is_bundle(spark: SparkSession, path: str) -> bool:
    path = path.rstrip("/")
    if not is_directory(spark, path) or "manifest.json" not in list_names(spark, path):
        return False
    try:
        return json.loads(read_text(spark, f"{path}/manifest.json")).get("kind") == KIND
    except ValueError:
        return False


def is_unfinished(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds nothing but what a bundle's first save left when it stopped halfway."""
    names = list_names(spark, path) if is_directory(spark, path) else []
    return bool(names) and all(name.startswith(SAVED) for name in names)


def load_bundle(spark: SparkSession, path: str) -> RiskBundle:
    """Read a bundle written by :meth:`RiskBundle.save`; anything else is an error naming the path."""
    path = path.rstrip("/")
    if not is_bundle(spark, path):
        raise ValueError(f"{path} is not a model bundle")
    meta = json.loads(read_text(spark, f"{path}/manifest.json"))
    # Boosted trees saved by MLlib itself have the same format.
    learner = {"BoostedTrees": BoostedTrees, "GBTClassificationModel": BoostedTrees,
               "LogisticRegressionModel": LogisticRegressionModel}[meta["learner"]]

    def load_member(i: int) -> Member:
        base = f"{path}/{meta['folder']}/member_{i}"
        prep = PreprocessorModel.from_json(read_text(spark, f"{base}/prep.json"))
        model = learner.load(f"{base}/model")
        cal = IsotonicRegressionModel.load(f"{base}/calibrator") if "calibrator" in list_names(spark, base) else None
        return Member(prep, model, cal)

    with ThreadPoolExecutor(max_workers=int(meta["members"])) as pool:
        members = list(pool.map(load_member, range(int(meta["members"]))))
    return RiskBundle(meta["model_name"], float(meta["threshold"]), bool(meta["calibrated"]), members,
                      meta.get("info", {}))
