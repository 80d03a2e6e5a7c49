"""Which catalog listings are headphone products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import catalog_predicates as P


def product_filter_flags(products: DataFrame) -> DataFrame:
    """Every listing with the outcome of each eligibility test; repeats are kept."""
    pid = F.col("parent_asin")
    flags = products.select(
        pid,
        F.col("title"),
        P.in_category(F.col("categories")).alias("in_category"),
        P.title_match(F.col("title")).alias("title_match"),
        P.id_format(pid).alias("id_format"),
    )
    return flags.withColumn(
        "eligible",
        F.col("in_category")
        & F.col("title_match")
        & F.col("id_format")
        & F.coalesce(pid != F.lit(""), F.lit(False)),
    )


def eligible_products(products: DataFrame) -> DataFrame:
    """Distinct product ids, as written, of listings that pass every test on the same row.

    The distinct is a hash aggregate with a map-side partial step, so a product listed many
    times is combined before the shuffle.
    """
    return (
        product_filter_flags(products.select("parent_asin", "title", "categories"))
        .filter("eligible")
        .select("parent_asin")
        .distinct()
    )
