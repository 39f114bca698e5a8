"""The six reports, their first-version variants and two approximate companions.

Each report is defined once over *matched sales*: sale rows that already carry their
model's brand_name, origin_country and model_name (and, for the per-customer list,
their customer). ``matched_published`` builds those rows from the published tables by
id joins; the from-staging jobs pass the natural-key rows of ``normalize`` instead.

Money is averaged exactly: sums are decimal, the mean is rounded half away from zero
with integer division (see ``functions.numeric``). Sorting is ascending, nulls last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.numeric import decimal6, exact_mean, round_ratio_half_away
from motorlake.operators.parse import brand_usable, sale_usable


def _raise(message: str):
    return F.raise_error(F.lit(message))


# ------------------------------------------------------------------- matching
def matched_published(sales: DataFrame, models: DataFrame, brands: DataFrame,
                      customers: DataFrame | None = None) -> DataFrame:
    """Sales joined to their model and that model's brand (inner joins on ids).

    Models and brands are small published dimensions; the planner broadcasts them from
    file statistics, or adaptive execution does once their size is measured.
    """
    m = models.select("model_id", "model_name", F.col("brand_id").alias("_brand_id"))
    b = brands.select(F.col("brand_id").alias("_brand_id"), "brand_name", "origin_country")
    rows = (sales.join(m, "model_id").join(b, "_brand_id").drop("_brand_id"))
    if customers is not None:
        rows = rows.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
    return rows


# ------------------------------------------------------------------- A1
def missing_consumption_pct(models: DataFrame) -> DataFrame:
    """Percent of model rows (not sales) without a fuel consumption, to two decimals.

    Fails with a division by zero when there are no models.
    """
    agg = models.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("gasoline_consumption").isNull()).alias("nulls"))
    pct = round_ratio_half_away(F.col("nulls") * F.lit(10000), F.col("n"))
    value = F.when(F.col("n") == 0, _raise("division by zero: no models")).otherwise(
        (pct.cast("decimal(38,0)") / F.lit(100)).cast("decimal(5,2)"))
    return agg.select(value.cast("decimal(5,2)").alias("nulls_percentage_gasoline_consumption"))


# ------------------------------------------------------------------- A2 / A3
def _weighted_totals(group_cols: list, rows: DataFrame, value: Column) -> DataFrame:
    """Sum and number of the values, each counted ``times`` times."""
    return rows.groupBy(*group_cols).agg(
        F.sum(value * F.col("times")).alias("_total"),
        F.sum(F.when(value.isNotNull(), F.col("times"))).alias("_n"))


def _times(times: str | None) -> Column:
    return (F.lit(1) if times is None else F.col(times)).alias("times")


def _net_mean(group_cols: list, out_names: list[str], rows: DataFrame) -> DataFrame:
    agg = _weighted_totals(group_cols, rows, F.col("price"))
    return agg.select(*out_names, exact_mean(F.col("_total"), F.col("_n"), 2, "decimal(10,2)").alias("price_avg"))


def _discounted_mean(group_cols: list, out_names: list[str], rows: DataFrame) -> DataFrame:
    """First-version measure: mean of price * (1 - discount / 100), computed per row in
    double precision and fixed to six decimals before an exact average, so the result
    does not depend on the order in which partitions are summed."""
    measure = decimal6(F.col("price").cast("double") * (F.lit(1.0) - F.col("discount") / F.lit(100.0)))
    agg = _weighted_totals(group_cols, rows, measure)
    return agg.select(*out_names, exact_mean(F.col("_total"), F.col("_n"), 2, "decimal(12,2)").alias("price_avg"))


def avg_price_by_brand_year(matched: DataFrame, apply_discount: bool = False, times: str | None = None) -> DataFrame:
    """Mean net price per brand name and sale year, sorted by both (nulls last).

    Rows of equal brand name merge even under different brand ids. With
    ``apply_discount`` the first version's doubly discounted measure is used. ``times``
    names a column with the number of sales that each row stands for.
    """
    rows = matched.select("brand_name", F.year("sale_date").alias("year"), "price", "discount", _times(times))
    mean = _discounted_mean if apply_discount else _net_mean
    out = mean(["brand_name", "year"], ["brand_name", "year"], rows)
    return out.orderBy(F.col("brand_name").asc_nulls_last(), F.col("year").asc_nulls_last())


def in_year(year: int) -> Column:
    """Whether a sale is of that year, as a date range, which is pushed to the Parquet scan."""
    return (F.col("sale_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("sale_date") < F.lit(dt.date(year + 1, 1, 1)))


def avg_price_by_month(sales: DataFrame, year: int = 2022, apply_discount: bool = False, times: str | None = None) -> DataFrame:
    """Mean net price per month of one year; months without sales are absent.

    ``times`` names a column with the number of sales that each row stands for.
    """
    rows = sales.where(in_year(year)).select(
        F.month("sale_date").alias("month"), F.year("sale_date").alias("year"), "price", "discount", _times(times))
    mean = _discounted_mean if apply_discount else _net_mean
    return mean(["month", "year"], ["month", "year"], rows).orderBy("year", "month")


# ------------------------------------------------------------------- A4
def _dealt(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Rows in that many partitions by ``keys``, or wherever Spark puts them."""
    return rows.repartition(partitions, *keys) if partitions else rows


def cars_per_customer(matched: DataFrame, customer_key: list[str], partitions: int | None = None) -> DataFrame:
    """Cars per buying customer: '<brand> <model>' items joined by ', ', sorted by person.

    One row per customer key, so namesakes stay apart. Purchases are first counted per
    (customer, car) map-side, so a fleet buyer's thousands of sales reach the final
    aggregation as one row per distinct car; the list is expanded from those counts.
    Items are listed in sorted order; repeats are kept. ``partitions`` bounds what a task
    holds of many sales (see ``session.enough_partitions``).
    """
    item = F.concat(F.col("brand_name"), F.lit(" "), F.col("model_name"))
    keys = [c for c in customer_key if c not in ("first_name", "last_name")]
    bought = matched.select(*keys, "first_name", "last_name", item.alias("item"))
    per_car = _dealt(bought, partitions, *keys, "item").groupBy(*keys, "first_name", "last_name", "item").count()
    grouped = _dealt(per_car, partitions, *keys).groupBy(*keys, "first_name", "last_name").agg(
        F.sort_array(F.collect_list(F.when(F.col("item").isNotNull(),
                                           F.struct("item", "count")))).alias("_items"))
    expanded = F.flatten(F.transform("_items", lambda s: F.array_repeat(s["item"], s["count"].cast("int"))))
    cars = F.when(F.size("_items") > 0, F.array_join(expanded, ", "))
    person = F.concat_ws(" ", "first_name", "last_name")
    by_person = F.col("person").asc_nulls_last()
    listed = grouped.select(person.alias("person"), cars.alias("cars"))
    return listed.repartitionByRange(partitions, by_person).sortWithinPartitions(by_person) if partitions else listed.orderBy(by_person)


# ------------------------------------------------------------------- A5
def _list_price() -> Column:
    """Price before discount, price / (1 - discount / 100), in double precision.

    A discount of exactly 100 fails the job with a division by zero.
    """
    divisor = F.lit(1.0) - F.col("discount") / F.lit(100.0)
    return F.when(divisor == 0, _raise("division by zero: a sale has a discount of 100")).otherwise(
        F.col("price").cast("double") / divisor)


def list_price(matched: DataFrame) -> DataFrame:
    return matched.select(F.col("origin_country").alias("brand_origin"), _list_price().alias("list_price"))


def list_price_range_by_origin(matched: DataFrame) -> DataFrame:
    """Highest and lowest list price per brand origin (null origin is a group)."""
    prices = list_price(matched)
    return _price_range(prices.select("brand_origin", F.col("list_price").alias("_hi"), F.col("list_price").alias("_lo")))


def list_price_range_from_feed(parsed: DataFrame) -> DataFrame:
    """The same over the sales in a parsed feed, in one pass and without its customers.

    Neither customers nor repeats change a highest or lowest price. Prices are first put
    together per brand and origin; every origin of a brand then has all the brand's sales.
    """
    rows = parsed.where(brand_usable()).select(
        "brand_name", "brand_origin", sale_usable().alias("_sold"), F.when(sale_usable(), _list_price()).alias("_price"))
    brands = rows.groupBy("brand_name", "brand_origin").agg(
        F.max("_price").alias("_hi"), F.min("_price").alias("_lo"), F.bool_or("_sold").alias("_sold"))
    whole = "over (partition by brand_name)"
    ranges = brands.selectExpr("brand_origin", f"max(_hi) {whole} as _hi", f"min(_lo) {whole} as _lo", f"bool_or(_sold) {whole} as _sold")
    return _price_range(ranges.where("_sold"))


def _price_range(prices: DataFrame) -> DataFrame:
    agg = prices.groupBy("brand_origin").agg(F.max("_hi").alias("_hi"), F.min("_lo").alias("_lo"))
    return agg.select(
        "brand_origin",
        F.round(decimal6(F.col("_hi")), 2).cast("decimal(20,2)").alias("price_max"),
        F.round(decimal6(F.col("_lo")), 2).cast("decimal(20,2)").alias("price_min"),
    ).orderBy(F.col("brand_origin").asc_nulls_last())


# ------------------------------------------------------------------- A6
def count_customers_by_prefix(customers: DataFrame, prefix: str = "+1") -> DataFrame:
    """Customer rows whose phone starts with ``prefix`` exactly (pushed to the scan)."""
    return (customers.where(F.col("phone").startswith(prefix))
            .agg(F.count(F.lit(1)).alias("persons_from_usa_count")))


# ------------------------------------------------------------------- revenue
def revenue_by_origin_and_year(matched: DataFrame) -> DataFrame:
    """Sales count and net revenue per brand origin and sale year (nulls are groups),
    with the exact mean discount, sorted by origin and year, nulls last."""
    rows = matched.select(F.col("origin_country").alias("brand_origin"), F.year("sale_date").alias("year"),
                          "price", "discount")
    agg = rows.groupBy("brand_origin", "year").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"),
        F.sum(decimal6(F.col("discount"))).alias("_d"), F.count("discount").alias("_nd"))
    return agg.select(
        "brand_origin", "year", "sales", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        exact_mean(F.col("_d"), F.col("_nd"), 2, "decimal(7,2)").alias("avg_discount"),
    ).orderBy(F.col("brand_origin").asc_nulls_last(), F.col("year").asc_nulls_last())


def repeat_buyers(sales: DataFrame, customers: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Customers with at least ``min_purchases`` purchases and their total spend.

    Sales that differ in their id only are one purchase, as in the load.
    """
    purchases = sales.select("customer_id", "model_id", "color_id", "price", "discount", "sale_date").distinct()
    totals = purchases.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), F.sum("price").cast("decimal(20,2)").alias("total_spend"))
    return totals.where(F.col("purchases") >= min_purchases).join(customers, "customer_id").select(
        "customer_id", "first_name", "last_name", "phone", "purchases", "total_spend")


# ------------------------------------------------------------------- approximate
def approx_distinct_buyers_by_brand(parsed: DataFrame, log_size: int = 14) -> DataFrame:
    """Rows and an estimate of distinct phones per brand, in one pass.

    A theta sketch keeps up to 2^``log_size`` hashed phones: it is exact for fewer buyers and
    has a standard error under 1% beyond. Sketches merge before the shuffle, so a hot brand
    costs one small sketch per task.
    """
    rows = parsed.where(F.col("brand_name").isNotNull() & (F.col("brand_name") != F.lit("null")))
    return rows.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("phone", log_size)), F.lit(0)).cast("double").alias("buyers_estimate"))


def approx_list_price_quantiles_by_origin(matched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of list price per origin, from mergeable quantile sketches."""
    lp = list_price(matched).where(F.col("list_price").isNotNull())
    return lp.groupBy("brand_origin").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("list_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("list_price", 0.9, accuracy).alias("p90"),
    )


def brand_transitions(matched: DataFrame, partitions: int | None = None) -> DataFrame:
    """How often customers who bought one brand bought each brand next: (from_brand, to_brand, purchases, share_pct).

    Equal sales are one purchase. A customer's purchases are put in order month by month, and the
    months are then linked by their first and last purchase, so that a fleet buyer's sales never
    meet in one task. ``partitions`` bounds what a task holds of many sales (see ``session.enough_partitions``).
    """
    alike = ["customer_id", "month", "model_id", "color_id", "price", "discount", "sale_date", "brand_name"]
    dated = matched.where(F.col("sale_date").isNotNull()).select("*", F.trunc("sale_date", "month").alias("month")).select(*alike, "sale_id")
    bought = (_dealt(dated, partitions, "customer_id", "month").groupBy(*alike).agg(F.min("sale_id").alias("sale_id"))
              .select("customer_id", "month", F.struct("sale_date", "sale_id", "brand_name").alias("buy")))
    months = bought.groupBy("customer_id", "month").agg(F.min("buy").alias("first"), F.max("buy").alias("last"))
    pairs = bought.selectExpr("buy", "lead(buy) over (partition by customer_id, month order by buy) as next").unionAll(
        _dealt(months, partitions, "customer_id").selectExpr("last", "lead(first) over (partition by customer_id order by month)"))
    counts = (pairs.where("next is not null")
              .groupBy(F.col("buy.brand_name").alias("from_brand"), F.col("next.brand_name").alias("to_brand")).agg(F.count("*").alias("purchases")))
    share = round_ratio_half_away(F.col("purchases") * 10000, F.expr("sum(purchases) over (partition by from_brand)"))
    return counts.select("*", (share.cast("decimal(38,0)") / 100).cast("decimal(5,2)").alias("share_pct"))
