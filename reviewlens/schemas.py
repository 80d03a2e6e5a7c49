"""Declared schemas and the label vocabulary shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# Complaint classes in their fixed order; OTHER is only ever chosen by people.
LABELS = [
    "NO_COMPLAINT",
    "FUNCTIONALITY",
    "BUILD_QUALITY",
    "SHIPPING",
    "FIT_COMPATIBILITY",
    "USABILITY_SETUP",
    "OTHER",
]
# The six classes the rules and the model can produce, in the fixed report order.
MODEL_LABELS = LABELS[:6]
# Outcomes of resolving rule votes.
LABELED, ABSTAIN, CONFLICT = "LABELED", "ABSTAIN", "CONFLICT"
STATUSES = [LABELED, ABSTAIN, CONFLICT]

_IMAGE = T.StructType(
    [
        T.StructField("small_image_url", T.StringType()),
        T.StructField("medium_image_url", T.StringType()),
        T.StructField("large_image_url", T.StringType()),
        T.StructField("attachment_type", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("parent_asin", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_number", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("store", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)
# Columns the product tests need; the rest of a listing is optional.
PRODUCT_REQUIRED = ["parent_asin", "title", "categories"]

RAW_REVIEWS = T.StructType(
    [
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", T.ArrayType(_IMAGE)),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
    ]
)
REVIEW_REQUIRED = [
    "rating",
    "title",
    "text",
    "parent_asin",
    "user_id",
    "timestamp",
    "helpful_vote",
    "verified_purchase",
]

CANONICAL = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("review_title", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_votes", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
    ]
)
CANONICAL_COLUMNS = CANONICAL.fieldNames()

CLEAN_EXTRA = T.StructType(
    [
        T.StructField("cleaned_review_text", T.StringType()),
        T.StructField("review_datetime", T.TimestampType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("review_length_chars", T.IntegerType()),
        T.StructField("review_word_count", T.IntegerType()),
        T.StructField("product_prior_review_count", T.LongType()),
        T.StructField("product_prior_average_rating", T.DoubleType()),
    ]
)
CLEAN = T.StructType(CANONICAL.fields + CLEAN_EXTRA.fields)
CLEAN_COLUMNS = CLEAN.fieldNames()

LABELED_REVIEWS = T.StructType(
    CLEAN.fields
    + [
        T.StructField("weak_label", T.StringType()),
        T.StructField("weak_label_status", T.StringType()),
    ]
)
LABELED_COLUMNS = LABELED_REVIEWS.fieldNames()

ANNOTATIONS = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("cleaned_review_text", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("human_label", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)
ANNOTATION_COLUMNS = ANNOTATIONS.fieldNames()

PROVENANCE = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("cleaned_review_text", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("weak_label", T.StringType()),
        T.StructField("weak_label_status", T.StringType()),
    ]
)
PROVENANCE_COLUMNS = PROVENANCE.fieldNames()
