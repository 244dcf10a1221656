"""One name for the many spellings of each city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.components import connected_groups
from orderlens.sources.tables import TableBundle

#: Shorter names are not compared by spelling, as one letter makes another place of them.
LEAST_LETTERS = 5


def _forms(cities: pd.Series) -> pd.DataFrame:
    """A city in lower case with single spaces, and the same without accents. Spark has no canonical decomposition."""
    clean = cities.map(lambda city: " ".join(city.lower().split()))
    bare = clean.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))
    return pd.DataFrame({"clean": clean, "bare": bare})


def _mentions(t: TableBundle) -> DataFrame:
    """How often each city is written under each state and postcode prefix."""
    tables = ((t.order_customers, "customer"), (t.sellers, "seller"), (t.geolocation, "geolocation"))
    parts = [rows.select(*[F.col(f"{kind}_{c}").alias(c) for c in ("state", "city", "zip_code_prefix")]) for rows, kind in tables]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("state", "city", "zip_code_prefix").agg(F.count(F.lit(1)).alias("n"))


def one_letter_apart(names: DataFrame, within: list[str], name: str) -> DataFrame:
    """Pairs ``(a, b)`` of names in the same group that differ by one inserted, deleted or replaced character.

    Two such names become equal once at most one character is left out of
    each. So every name is filed under itself and under each form with one
    character less, and only names filed together are compared.
    """
    left_out = F.transform(
        F.sequence(F.lit(1), F.char_length(name)),
        lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.char_length(name))),
    )
    filed = names.select(*within, F.col(name).alias("a"), F.explode(F.array_distinct(F.array_append(left_out, F.col(name)))).alias("_form")).distinct()
    other = filed.select(*within, F.col("a").alias("b"), "_form")
    pairs = filed.join(other, [*within, "_form"]).where("a < b").select(*within, "a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") == 1)


def uniform_city_names(t: TableBundle) -> DataFrame:
    """Every stored spelling of a city per state, with the most used clean spelling of that city and its mentions.

    Within a state, names that are equal without case, accents and spare
    white space are one city, and so are names of at least five characters
    that differ by one character under the same postcode prefix, also through
    chains of such names. A NULL city or state is kept with a name of NULL.
    """
    mentions = _mentions(t)
    spelled = mentions.groupBy("state", "city").agg(F.sum("n").alias("mentions"))
    known = F.col("state").isNotNull() & F.col("city").isNotNull()
    forms = spelled.where(known).select("city").distinct()
    forms = forms.select("city", F.pandas_udf(_forms, "clean string, bare string")("city").alias("_f")).select("city", "_f.*")
    places = mentions.where(known).join(forms, "city").where(F.char_length("bare") >= LEAST_LETTERS).select("state", "zip_code_prefix", "bare").distinct()
    pairs = one_letter_apart(places, ["state", "zip_code_prefix"], "bare")
    links = pairs.select(F.struct("state", F.col("a").alias("bare")).alias("a"), F.struct("state", F.col("b").alias("bare")).alias("b"))
    roots = connected_groups(links.distinct()).select("node.state", "node.bare", F.col("root.bare").alias("_root"))
    named = spelled.join(forms, "city", "left").join(roots, ["state", "bare"], "left").withColumn("_root", F.coalesce("_root", "bare"))
    uses = named.groupBy("state", "_root", "clean").agg(F.sum("mentions").alias("_n"))
    best = uses.groupBy("state", "_root").agg(F.min_by("clean", F.struct(-F.col("_n"), F.col("clean"))).alias("city_name"))
    return named.join(best, ["state", "_root"], "left").select("state", "city", "city_name", "mentions")
