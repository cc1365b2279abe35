"""One name per city, whatever the exports call it.

Exports spell a city with or without accents, hyphens and capitals, and with typing
errors.  Spellings are one place when their cores (letters and digits only, in lower
case, without accents) are equal, or differ by one character at the same zip prefix.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.cleaning import blank_to_null, missing
from ..operators.components import smallest_connected


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Text with each accent as a character of its own."""
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def city_core(city: Column) -> Column:
    """The letters and digits of a name, in lower case and without accents."""
    return F.regexp_replace(_decomposed(F.lower(city)), r"[^\p{L}\p{Nd}]", "")


def _gaps(core: Column) -> Column:
    """Every (place, rest) that one more or one different character at that place leads to.

    Two different cores share a gap exactly if they differ by one inserted, deleted or
    replaced character, so similar names meet by equality and no pairs are compared.
    """
    size = F.length(core)
    dropped = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(core, F.lit(1), i - 1), F.substring(core, i + 1, size)).alias("rest")))
    return F.concat(dropped, F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(
        i.alias("place"), core.alias("rest"))))


def unify_city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per state and city spelling of both exports: row_count and the place's unified_city.

    ``unified_city`` is the spelling with most rows; ties go to the first in byte order.
    Repeated rows count once, and rows without a city or state are left out.
    """
    rows = [df.distinct().select(F.col(f"{who}_state").alias("state"), F.col(f"{who}_city").alias("city"),
                                 blank_to_null(f"{who}_zip_code_prefix").alias("zip"))
            for df, who in ((customers, "customer"), (sellers, "seller"))]
    # From here on the data grow with the number of places, not of customers.
    names = (rows[0].union(rows[1]).where(~missing("state") & ~missing("city"))
             .groupBy("state", "city", "zip").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("core", city_core(F.col("city"))).where("core != ''")
             .withColumn("node", F.concat("state", F.lit("\t"), "core")).checkpoint())
    gaps = (names.where("zip IS NOT NULL").select("state", "zip", "core", "node").distinct()
            .select("state", "zip", "node", F.explode(_gaps(F.col("core"))).alias("gap")))
    links = gaps.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("state", "zip", "gap")).alias("b"))
    spellings = (names.groupBy("state", "city", "node").agg(F.sum("rows").alias("row_count"))
                 .join(smallest_connected(links), "node", "left").withColumn("place", F.coalesce("low", "node")))
    chosen = spellings.groupBy("place").agg(
        F.min(F.struct((-F.col("row_count")).alias("order"), "city"))["city"].alias("unified_city"))
    return spellings.join(chosen, "place").select("state", "city", "row_count", "unified_city")
