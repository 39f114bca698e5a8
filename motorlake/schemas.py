"""Declared schemas of the staging feed and of the published warehouse tables."""

from pyspark.sql import types as T

STAGING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("auto", T.StringType()),
    T.StructField("gasoline_consumption", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("person_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("brand_origin", T.StringType()),
])

BRANDS_SCHEMA = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("origin_country", T.StringType()),
])

MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("gasoline_consumption", T.DoubleType()),
])

COLORS_SCHEMA = T.StructType([
    T.StructField("color_id", T.LongType()),
    T.StructField("color_name", T.StringType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("phone", T.StringType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("color_id", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
])

# Published table name -> schema, in load order (parents first).
WAREHOUSE_SCHEMAS = {
    "brands": BRANDS_SCHEMA,
    "models": MODELS_SCHEMA,
    "colors": COLORS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "sales": SALES_SCHEMA,
}

# Declared text limits (VARCHAR lengths) of the published tables.
LENGTH_LIMITS = {
    "brands": {"brand_name": 30, "origin_country": 50},
    "models": {"model_name": 50},
    "colors": {"color_name": 20},
    "customers": {"first_name": 50, "last_name": 50, "phone": 25},
}

# Natural-key columns that the built tables carry next to their ids.
SALE_NATURAL_KEY = [
    "brand_name", "origin_country", "model_name", "gasoline_consumption", "color_name",
    "first_name", "last_name", "phone", "price", "discount", "sale_date",
]
