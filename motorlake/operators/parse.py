"""Split and type the staging feed (one narrow projection, no shuffle, no UDF).

``auto`` packs ``<brand> <model>, <color>``; ``person_name`` packs a first word and the
rest. Sentinels differ per column: consumption treats blank and the text 'null' (any
case) as missing, the phone treats blank and exactly 'null' as missing, the discount
treats only blank as missing (meaning 0). Present text that fails its form is set to
null and flagged in ``bad_<field>``; deciding whether a flag aborts a load is left to
the audits, because only rows that reach a table matter there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.numeric import cents_of_price, decimal_from_cents
from motorlake.functions.text import (
    after_prefix, first_field, first_word, is_blank, is_null_text, parse_date, parse_number, second_field,
    trim_spaces,
)

PARSED_COLUMNS = [
    "id", "brand_name", "model_name", "color_name", "gasoline_consumption", "first_name",
    "last_name", "phone", "price", "discount", "sale_date", "brand_origin",
    "bad_consumption", "bad_price", "bad_discount", "bad_date",
]

PRICE_LIMIT = 10 ** 8  # NUMERIC(10, 2) holds values below 1e8


def brand_expr(auto: Column) -> Column:
    """Trimmed text before the first space of the untrimmed ``auto``."""
    return trim_spaces(first_word(auto))


def model_expr(auto: Column, brand: Column) -> Column:
    """Text before the first comma, after the brand and one separator, trimmed."""
    return trim_spaces(after_prefix(first_field(auto, ","), brand))


def color_expr(auto: Column) -> Column:
    """Second field of ``auto`` split on comma-space, trimmed ('' when absent)."""
    return trim_spaces(second_field(auto, ", "))


def parse_columns(raw: DataFrame) -> list[Column]:
    auto = F.col("auto")
    brand = brand_expr(auto)

    consumption_text = F.col("gasoline_consumption")
    consumption_missing = consumption_text.isNull() | is_blank(consumption_text) | is_null_text(consumption_text)
    consumption, consumption_ok = parse_number(consumption_text)

    discount_text = F.col("discount")
    discount_missing = discount_text.isNull() | is_blank(discount_text)
    discount, discount_ok = parse_number(discount_text)

    date_text = F.col("date")
    sale_date, date_ok = parse_date(date_text)

    price = F.col("price")
    cents = cents_of_price(price, PRICE_LIMIT)
    price_ok = cents.isNotNull() & (F.abs(cents) < F.lit(PRICE_LIMIT * 100))

    phone = trim_spaces(F.col("phone"))
    person = trim_spaces(F.col("person_name"))
    first = first_word(person)

    return [
        F.col("id"),
        brand.alias("brand_name"),
        model_expr(auto, brand).alias("model_name"),
        color_expr(auto).alias("color_name"),
        F.when(~consumption_missing & consumption_ok, consumption).alias("gasoline_consumption"),
        first.alias("first_name"),
        trim_spaces(after_prefix(person, first)).alias("last_name"),
        F.when((phone != F.lit("")) & (phone != F.lit("null")), phone).alias("phone"),
        F.when(price_ok, decimal_from_cents(cents)).alias("price"),
        F.when(discount_missing, F.lit(0.0)).when(discount_ok, discount).alias("discount"),
        sale_date.alias("sale_date"),
        F.col("brand_origin"),
        (~consumption_missing & ~consumption_ok).alias("bad_consumption"),
        (price.isNotNull() & ~price_ok).alias("bad_price"),
        (~discount_missing & ~discount_ok).alias("bad_discount"),
        (date_text.isNotNull() & ~date_ok).alias("bad_date"),
    ]


def parse_staging(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every staging row (repeats kept) into typed brand/model/color/customer/sale fields.

    ``keep`` names extra raw columns to carry through (for instance the feed position).
    """
    extra = [F.col(c) for c in (keep or [])]
    return raw.select(*parse_columns(raw), *extra)


# Row predicates over parsed rows, shared by the builds, the audits and the reports.
def brand_usable(brand_name: Column | None = None) -> Column:
    b = F.col("brand_name") if brand_name is None else brand_name
    return b.isNotNull() & (b != F.lit("null"))


def model_usable() -> Column:
    m = F.col("model_name")
    return m.isNotNull() & (m != F.lit(""))


def color_usable() -> Column:
    c = F.col("color_name")
    return c.isNotNull() & (c != F.lit(""))


def phone_usable() -> Column:
    return F.col("phone").isNotNull()


def no_bad_flags() -> Column:
    return ~(F.col("bad_consumption") | F.col("bad_price") | F.col("bad_discount") | F.col("bad_date"))


def sale_usable() -> Column:
    """Rows that become a sale: every part of the purchase is usable."""
    return no_bad_flags() & brand_usable() & model_usable() & color_usable() & phone_usable()
