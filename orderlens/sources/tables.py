"""Load the nine raw tables with declared schemas.

Each table may be a header CSV or Parquet (a file or a folder of parts) named
after the table. Columns are selected by name and cast to the declared type, so
extra columns are ignored and column order does not matter. Blank text in a
typed column becomes NULL; ids keep their text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import TABLE_NAMES, TABLE_SCHEMAS
from orderlens.session import path_exists

_SUFFIXES = (".parquet", ".csv", "")


@dataclass(frozen=True)
class TableBundle:
    """The nine typed tables of one export."""

    shop_orders: DataFrame
    order_customers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    category_translation: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """The stored path of a table in a folder, or None when it is absent."""
    base = folder.rstrip("/")
    for suffix in _SUFFIXES:
        candidate = f"{base}/{name}{suffix}"
        if path_exists(spark, candidate):
            return candidate
    return None


def _typed(col: Column, dtype: T.DataType, from_text: bool) -> Column:
    if isinstance(dtype, T.StringType):
        return col.cast("string")
    if from_text:
        col = F.when(F.trim(col) == "", F.lit(None)).otherwise(col)
    return col.cast(dtype)


#: Tables whose text fields may hold line breaks. Spark cannot split their CSV files; it splits all others.
WITH_LINE_BREAKS = frozenset(("order_reviews",))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema."""
    schema = TABLE_SCHEMAS[name]
    is_csv = path.endswith(".csv") or _folder_of_csv(spark, path)
    if is_csv:
        raw = (
            spark.read.option("header", True).option("multiLine", name in WITH_LINE_BREAKS)
            .option("escape", '"').option("inferSchema", False).csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    present = {c.lstrip("\ufeff"): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} at {path} lacks columns: {', '.join(missing)}")
    return raw.select(
        *[_typed(F.col(f"`{present[f.name]}`"), f.dataType, is_csv).alias(f.name) for f in schema.fields]
    )


def _folder_of_csv(spark: SparkSession, path: str) -> bool:
    from orderlens.session import list_names

    names = [n for n in list_names(spark, path) if not n.startswith(("_", "."))]
    return bool(names) and all(n.endswith(".csv") for n in names)


def load_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = TABLE_NAMES) -> TableBundle:
    """Read the raw tables from one folder.

    If any table is missing, one error names every missing table and nothing
    is read. Tables not in ``names`` are left as empty typed frames, so a job
    needs only the tables it uses.
    """
    paths = {n: table_path(spark, folder, n) for n in names}
    missing = sorted(n for n, p in paths.items() if p is None)
    if missing:
        raise FileNotFoundError(f"missing tables in {folder}: {', '.join(missing)}")
    frames = {}
    for name in TABLE_NAMES:
        if name in paths:
            frames[name] = read_table(spark, paths[name], name)
        else:
            frames[name] = spark.createDataFrame([], TABLE_SCHEMAS[name])
    return TableBundle(**frames)


def ingest_raw_tables(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Read all nine tables, optionally write each typed table as Parquet, and report sizes.

    Returns one row per table: its name, input row count (repeated rows
    kept) and declared column count. When ``out_folder`` is given, each typed
    table is written to ``out_folder/<table>``; nothing is written if any
    table is missing.
    """
    bundle = load_tables(spark, folder)
    parts = []
    for name in TABLE_NAMES:
        df = bundle.table(name)
        if out_folder is not None:
            target = f"{out_folder.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(target)
            df = spark.read.parquet(target)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.col("rows"),
                F.lit(len(TABLE_SCHEMAS[name].fields)).cast("int").alias("columns"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
