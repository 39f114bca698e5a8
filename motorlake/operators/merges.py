"""Incremental merges of the staging feed into already published tables.

Customers are upserted by phone: published rows stay as they are and unseen phones get
new ids above the current maximum. Sales are resolved against the published dimensions
(only unambiguous matches count) and appended unless an equal purchase exists.
Both are anti-joins on the natural key, so running them again with the same feed adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.keys import number_rows
from motorlake.operators.normalize import customer_rows
from motorlake.operators.parse import no_bad_flags
from motorlake.session import materialize

#: What makes a published sale, apart from its id.
PURCHASE = ["model_id", "color_id", "phone", "price", "discount", "sale_date"]


def max_id(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def upsert_customers(customers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Published customers unchanged (``is_new`` false) plus the feed's customers whose
    phone is not published yet, with new ids above the largest published id."""
    known = customers.select(F.col("phone").alias("_phone")).where(F.col("_phone").isNotNull())
    fresh = customer_rows(parsed).join(known, F.col("phone") == F.col("_phone"), "left_anti")
    keyed = number_rows(fresh, "customer_id", ["phone", "first_name", "last_name"], start=max_id(customers, "customer_id") + 1)
    old = customers.select("customer_id", "first_name", "last_name", "phone", F.lit(False).alias("is_new"))
    new = keyed.select("customer_id", "first_name", "last_name", "phone", F.lit(True).alias("is_new"))
    return old.unionByName(new)


def _unique_by(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Rows whose key occurs exactly once (an ambiguous key resolves to nothing)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias(id_col))
            .where(F.col("_n") == 1).drop("_n"))


def new_sales(parsed: DataFrame, sales: DataFrame, brands: DataFrame, models: DataFrame,
              colors: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed purchases that resolve unambiguously and are not published yet.

    ``customers`` is the merged customer table (see ``upsert_customers``). The result
    carries ``customer_id`` for appending and no ``sale_id`` yet.
    """
    b = _unique_by(brands.where(F.col("brand_name").isNotNull()), ["brand_name"], "brand_id")
    m = _unique_by(models.where(F.col("model_name").isNotNull() & F.col("brand_id").isNotNull()),
                   ["brand_id", "model_name", "gasoline_consumption"], "model_id")
    c = _unique_by(colors.where(F.col("color_name").isNotNull()), ["color_name"], "color_id")
    cu = _unique_by(customers.where(F.col("phone").isNotNull()), ["phone"], "customer_id")

    purchases = (parsed.where(no_bad_flags())
                 .select("brand_name", "model_name", "gasoline_consumption", "color_name", "phone",
                         "price", "discount", "sale_date").distinct())
    mm = m.select(F.col("brand_id").alias("_m_brand"), F.col("model_name").alias("_m_model"),
                  F.col("gasoline_consumption").alias("_m_cons"), "model_id")
    resolved = (purchases.join(b, "brand_name")
                .join(mm, (F.col("brand_id") == F.col("_m_brand")) & (F.col("model_name") == F.col("_m_model"))
                      & F.col("gasoline_consumption").eqNullSafe(F.col("_m_cons")))
                .join(c, "color_name")
                .join(cu, "phone")
                .select("model_id", "color_id", "phone", "customer_id", "price", "discount", "sale_date")
                .distinct())
    resolved = materialize(resolved, "resolved-purchases")

    # Only published sales of the same car, color, price, discount and date need their customer's phone.
    same = [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in PURCHASE if c != "phone"]
    published = sales.select("customer_id", *[F.col(c).alias(f"_e_{c}") for c in PURCHASE if c != "phone"])
    buyers = customers.select("customer_id", F.col("phone").alias("_e_phone"))
    existing = published.join(resolved, same, "left_semi").join(buyers, "customer_id").drop("customer_id")
    return resolved.join(existing, [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in PURCHASE], "left_anti")


def merge_sales(parsed: DataFrame, sales: DataFrame, brands: DataFrame, models: DataFrame,
                colors: DataFrame, customers: DataFrame) -> DataFrame:
    """New sales with ids above the largest published ``sale_id``."""
    fresh = new_sales(parsed, sales, brands, models, colors, customers)
    keyed = number_rows(fresh, "sale_id", PURCHASE, start=max_id(sales, "sale_id") + 1)
    return keyed.select("sale_id", "model_id", "customer_id", "color_id", "phone", "price", "discount",
                           "sale_date")
