"""Column names, schemas and fixed parameters shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a monthly export, in the order the exports usually list them.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Typed raw events: the nine export columns plus the file that delivered the row.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Clean events, as written to Parquet (partitioned by ``source``).
CLEAN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("category_top", T.StringType()),
        T.StructField("price_bucket", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_EVENT_SCHEMA.fields)

# The user profile: one row per user.
USER_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("std_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("last_month", T.IntegerType()),
        T.StructField("span_months", T.IntegerType()),
        T.StructField("entropy_cat", T.DoubleType()),
        T.StructField("top_brand", T.StringType()),
        T.StructField("brand_loyalty", T.DoubleType()),
        T.StructField("peak_hour", T.IntegerType()),
        T.StructField("weekend_ratio", T.DoubleType()),
        T.StructField("dominant_bucket", T.StringType()),
    ]
)
USER_FEATURE_COLUMNS = tuple(f.name for f in USER_FEATURE_SCHEMA.fields)

# Profile columns rounded to four places when a profile is built.
ROUNDED_FEATURES = (
    "total_spend",
    "avg_price",
    "std_price",
    "min_price",
    "max_price",
    "entropy_cat",
    "brand_loyalty",
    "weekend_ratio",
)

# The eight model features used for segmentation, similarity and PCA, in model order.
MODEL_FEATURES = (
    "frequency",
    "total_spend",
    "avg_price",
    "std_price",
    "entropy_cat",
    "brand_loyalty",
    "weekend_ratio",
    "peak_hour",
)

# Names of the monthly exports read when they lie directly at the data root.
NAMED_EXPORTS = (
    "2019-Oct.csv",
    "2019-Nov.csv",
    "2019-Dec.csv",
    "2020-Jan.csv",
    "2020-Feb.csv",
    "2020-Mar.csv",
    "2020-Apr.csv",
)

# CSV field values that mean "missing".
NULL_TOKENS = ("NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None")

# Price bands, right-closed: low <= 50 < mid <= 300 < high.
LOW_BAND_MAX = 50.0
MID_BAND_MAX = 300.0
PRICE_BUCKETS = ("low", "mid", "high")

UNKNOWN = "unknown"

# Defaults of the reports and of segmentation.
TOP_BRANDS_K = 30
TOP_CATEGORIES_K = 20
N_SEGMENTS = 5
SEED = 42
SAMPLE_SIZE = 2048
HISTOGRAM_BINS = 40
HEATMAP_USERS = 100
