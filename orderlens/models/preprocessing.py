"""Preprocessing fitted on training rows: imputation, one-hot encoding and scaling.

Every statistic is computed by a Spark aggregate over the training rows;
only the fitted parameters (one median, mode and scale per feature and the
one-hot vocabulary) reach the driver, and they are applied as column
expressions, so transforming stays inside generated code.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.quantiles import exact_medians

INFREQUENT = "infrequent"


def fit_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact interpolated median of each column's non-null values: rows (feature, median).

    A column with no value is absent.
    """
    # One row per feature.
    return df.sparkSession.createDataFrame(list(exact_medians(df, columns).items()), "feature string, median double")


def _level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each level of each column occurs, NULL included: rows (feature, level, count)."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "feature", "level")
    return long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("count"))


def fit_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null level per column (ties: smallest level): rows (feature, mode, count)."""
    counts = _level_counts(df, columns).where(F.col("level").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("level"))
    return counts.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).select(
        "feature", F.col("level").alias("mode"), "count"
    )


def fit_one_hot(df: DataFrame, columns: Sequence[str], min_frequency: int = 20) -> DataFrame:
    """Level counts per column and the column each level encodes to: rows (feature, level, count, encoded_as).

    Levels seen at least ``min_frequency`` times get their own column; rarer
    levels share the column 'infrequent'. Apply it after mode imputation.
    """
    counts = _level_counts(df, columns).where(F.col("level").isNotNull())
    return counts.select(
        "feature", "level", "count",
        F.when(F.col("count") >= min_frequency, F.col("level")).otherwise(F.lit(INFREQUENT)).alias("encoded_as"),
    )


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation (1 when 0) per column: rows (feature, mean, scale)."""
    wide = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c) for c in columns])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`.mean").alias("mean"), F.col(f"`{c}`.sd").alias("sd"))
        for c in columns
    ])).alias("_s")).select("_s.*")
    return long.select("feature", "mean", F.when((F.col("sd") == 0) | F.col("sd").isNull(), 1.0).otherwise(F.col("sd")).alias("scale"))


@dataclass
class PreprocessorModel:
    """Fitted imputation, encoding and optional scaling for a fixed column list."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    modes: dict[str, str]
    frequent: dict[str, list[str]]
    rare: dict[str, list[str]]
    scaling: dict[str, list[float]] = field(default_factory=dict)
    output_col: str = "features"

    @property
    def output_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={lvl}" for lvl in self.encoded_levels(c)]
        return names

    def imputed_columns(self) -> list:
        cols = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c])))
            if c in self.scaling:
                mean, scale = self.scaling[c]
                x = (x - F.lit(float(mean))) / F.lit(float(scale))
            cols.append(x.alias(f"_n_{c}"))
        for c in self.categorical:
            lvl = F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c]))
            for v in self.frequent[c]:
                cols.append((lvl == F.lit(v)).cast("double").alias(f"_h_{c}={v}"))
            if self.rare[c]:
                cols.append(lvl.isin(self.rare[c]).cast("double").alias(f"_h_{c}={INFREQUENT}"))
        return cols

    def encoded_levels(self, column: str) -> list[str]:
        """What the design columns of a categorical column stand for, in their order."""
        return [*self.frequent[column], *([INFREQUENT] if self.rare[column] else [])]

    def compact_columns(self) -> list:
        """The design with one column per feature: numbers as in the design, of a categorical feature the position of
        the design column that holds 1 (their number if none does)."""
        cols = self.imputed_columns()[:len(self.numeric)]
        for c in self.categorical:
            lvl = F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c]))
            at = F.array_position(F.array(*[F.lit(v) for v in self.frequent[c]]).cast("array<string>"), lvl) - 1
            known = F.when(at >= 0, at)
            if self.rare[c]:
                known = known.when(lvl.isin(self.rare[c]), len(self.frequent[c]))
            cols.append(known.otherwise(len(self.encoded_levels(c))).cast("int").alias(f"_c_{c}"))
        return cols

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the design vector; the input columns are kept."""
        inner = [f"_n_{c}" for c in self.numeric]
        for c in self.categorical:
            inner += [f"_h_{c}={v}" for v in self.frequent[c]]
            if self.rare[c]:
                inner.append(f"_h_{c}={INFREQUENT}")
        wide = df.select("*", *self.imputed_columns())
        if not inner:
            raise ValueError("no usable feature: every column is empty on the fit rows")
        assembled = VectorAssembler(inputCols=inner, outputCol=self.output_col).transform(wide)
        return assembled.select(*df.columns, self.output_col)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "PreprocessorModel":
        return PreprocessorModel(**json.loads(text))


def fit_preprocessor(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], min_frequency: int = 20,
                     scale_numeric: bool = False, output_col: str = "features") -> PreprocessorModel:
    """Fit imputation (median, mode), one-hot encoding (after imputation) and optional scaling.

    A numeric column without any value on the fit rows is dropped, as is a
    categorical column without any level.
    """
    medians = exact_medians(df, numeric) if numeric else {}
    counts = {c: {} for c in categorical}
    if categorical:
        for r in _level_counts(df, categorical).collect():
            counts[r["feature"]][r["level"]] = r["count"]
    missing = {c: levels.pop(None, 0) for c, levels in counts.items()}
    modes = {c: min(levels, key=lambda v: (-levels[v], v)) for c, levels in counts.items() if levels}
    num = [c for c in numeric if c in medians]
    cat = [c for c in categorical if c in modes]
    frequent, rare = {}, {}
    for c in cat:
        counts[c][modes[c]] += missing[c]
        frequent[c] = sorted(v for v, n in counts[c].items() if n >= min_frequency)
        rare[c] = sorted(v for v, n in counts[c].items() if n < min_frequency)
    scaling = {}
    if scale_numeric and num:
        filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))).alias(c) for c in num])
        scaling = {r["feature"]: [r["mean"], r["scale"]] for r in fit_standardizer(filled, num).collect()}
    return PreprocessorModel(num, cat, medians, modes, frequent, rare, scaling, output_col)
