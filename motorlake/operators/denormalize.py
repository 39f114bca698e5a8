"""One wide row per published sale, with its model, brand, color and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def denormalize_sale_facts(sales: DataFrame, models: DataFrame, brands: DataFrame,
                           colors: DataFrame, customers: DataFrame) -> DataFrame:
    """Left joins keep every sale; a null or dangling key leaves that parent's columns null.

    Model, brand and color tables are small and broadcast by the planner; the customer
    table grows with the sales, so that join is shuffled (adaptive execution splits a
    hot customer's partition).
    """
    m = models.select("model_id", "model_name", "gasoline_consumption", F.col("brand_id").alias("_brand_id"))
    b = brands.select(F.col("brand_id").alias("_brand_id"), "brand_name", "origin_country")
    c = colors.select("color_id", "color_name")
    cu = customers.select("customer_id", "first_name", "last_name", "phone")
    wide = (sales.join(m, "model_id", "left").join(b, "_brand_id", "left")
            .join(c, "color_id", "left").join(cu, "customer_id", "left"))
    return wide.select("sale_id", "sale_date", "price", "discount", "model_name", "gasoline_consumption",
                       "brand_name", "origin_country", "color_name", "first_name", "last_name", "phone")
