"""Raw reviews of eligible products to canonical reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.json_ids import review_id
from reviewlens.operators.catalog import eligible_products, product_filter_flags
from reviewlens.operators.keysets import set_apart
from reviewlens.schemas import CANONICAL


def review_ids(reviews: DataFrame) -> DataFrame:
    """Every raw review with its stable id; title, rating and votes do not enter the id."""
    return reviews.select(
        "parent_asin",
        "user_id",
        "timestamp",
        review_id(F.col("parent_asin"), F.col("user_id"), F.col("timestamp"), F.col("text")).alias(
            "review_id"
        ),
    )


def canonical_reviews(reviews: DataFrame) -> DataFrame:
    """Rename, type and order the review columns; drop user, variant and images."""
    rid = review_id(F.col("parent_asin"), F.col("user_id"), F.col("timestamp"), F.col("text"))
    cols = {
        "review_id": rid,
        "product_id": F.col("parent_asin"),
        "review_title": F.col("title"),
        "review_text": F.col("text"),
        "rating": F.col("rating"),
        "timestamp": F.col("timestamp"),
        "helpful_votes": F.col("helpful_vote"),
        "verified_purchase": F.col("verified_purchase"),
    }
    return reviews.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in CANONICAL.fields])


def reviews_in_scope(reviews: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Reviews whose ``parent_asin`` equals an eligible id exactly; never multiplies rows.

    A left-semi join: Spark broadcasts the id set only when adaptive execution has measured
    it under the broadcast threshold, and otherwise shuffles both sides, splitting a hot
    product's partition when skew-join handling is on.
    """
    ids = product_ids.select(F.col("parent_asin").alias("_eligible_id"))
    return reviews.join(ids, reviews["parent_asin"] == ids["_eligible_id"], "left_semi")


def ingest_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Canonical reviews of eligible headphone products; repeated raw rows stay.

    The id filter runs before hashing, so only reviews in scope pay for the SHA-256. Reviews are not shuffled for
    it: ids of reviewed products are looked up once each, and only reviews of products that may lack an eligible
    listing, and may have one, are joined.
    """
    eligible = eligible_products(products)
    lost = reviews.select("parent_asin").distinct().join(eligible, "parent_asin", "left_anti")
    maybe_lost, kept = set_apart(reviews, lost, "parent_asin")
    unsure, _ = set_apart(maybe_lost, eligible, "parent_asin")
    return canonical_reviews(kept.unionByName(reviews_in_scope(unsure, eligible)))


def _spelling(product_id: F.Column) -> F.Column:
    """A product id without ASCII white space around it and with A-Z in lower case."""
    bare = F.btrim(product_id, F.lit(" \t\n\x0b\f\r"))
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _lost_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ids of reviewed products that are not eligible, with their number of reviews."""
    counts = reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("reviews"))
    lost = counts.join(eligible_products(products), "parent_asin", "left_anti")
    return lost.withColumn("spelling", _spelling(F.col("parent_asin")))


def respelled_ids(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ids of left-out reviews that are an eligible id but for letter case and white space around it."""
    eligible = eligible_products(products).withColumnRenamed("parent_asin", "eligible_id")
    eligible = eligible.withColumn("spelling", _spelling(F.col("eligible_id")))
    return _lost_products(products, reviews).join(eligible, "spelling").select("parent_asin", "eligible_id", "reviews")


def ingest_losses(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews that ingestion leaves out, counted by what their product's listings lack.

    Reviews are counted per product first, so neither a hot product nor repeated listings matter.
    """
    tests = ["in_category", "title_match", "id_format"]
    listings = product_filter_flags(products).groupBy("parent_asin")
    listings = listings.agg(F.lit(True).alias("listed"), *[F.bool_or(t).alias(t) for t in tests])
    spellings = eligible_products(products).select(_spelling(F.col("parent_asin")).alias("spelling")).distinct()
    found = _lost_products(products, reviews).join(listings, "parent_asin", "left")
    found = found.join(spellings.withColumn("respelled", F.lit(True)), "spelling", "left")
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in ("listed", *tests, "respelled")]
    return found.groupBy(*flags).agg(F.sum("reviews").alias("reviews"), F.count(F.lit(1)).alias("products"))
