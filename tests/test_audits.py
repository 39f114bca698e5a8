"""Each audit finds exactly the violations planted in small hand-made published tables."""

import datetime as dt
from decimal import Decimal

import pytest

from motorlake.operators import audits as A
from motorlake.schemas import WAREHOUSE_SCHEMAS

NAMES = {"brands": "brand_dim", "models": "model_dim", "colors": "color_dim", "customers": "customer_dim",
         "sales": "sale_facts"}


@pytest.fixture()
def tables(spark):
    # Made-up rows; each dirty value is planted for one rule.
    rows = {
        "brands": [(1, "Tesla", "USA"), (2, "BMW", "Germany"), (3, None, "Japan"), (4, " ", " "),
                   (5, "Tesla", "USA "), (6, "A" * 31, "Italy")],
        "models": [(10, "Model 3", 1, None), (11, "F80", 2, 8.3), (12, "F80", 2, 8.3), (13, None, 2, 5.0),
                   (14, "  ", 1, -1.0), (15, "X5", 99, 9.0), (16, "B" * 51, 2, 7.0)],
        "colors": [(20, "red"), (21, " red"), (22, None), (23, ""), (24, "c" * 21), (25, "red")],
        "customers": [(30, "Ann", "Lee", "+1-555-0101"), (31, None, None, "+1-555-0102"),
                      (32, "Bo", " ", "+1-555-0101"), (33, "Cy", "Fox", "9" * 26)],
        "sales": [(40, 10, 30, 20, Decimal("100.00"), 0.0, dt.date(2022, 1, 1)),
                  (41, 77, 31, 20, Decimal("0.00"), 120.0, dt.date(2030, 1, 1)),
                  (42, 11, 88, 99, Decimal("-5.00"), -1.0, None),
                  (42, None, None, None, None, None, None)],
    }
    return {t: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[t]) for t, r in rows.items()}


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_primary_keys(tables):
    assert _set(A.audit_primary_keys(tables, NAMES)) == [("sale_facts", 42, 2)]


def test_unique_keys(tables):
    assert _set(A.audit_unique_keys(tables, NAMES)) == [
        ("brand_dim", "Tesla", 2), ("color_dim", "red", 2), ("customer_dim", "+1-555-0101", 2), ("model_dim", "2|F80", 2)]


def test_not_null(tables):
    assert _set(A.audit_not_null(tables, NAMES)) == [
        ("brand_dim", "brand_name", 3), ("color_dim", "color_name", 22), ("model_dim", "model_name", 13)]


def test_foreign_keys(tables):
    assert _set(A.audit_foreign_keys(tables, NAMES)) == [
        ("model_dim", "brand_id", 15, 99), ("sale_facts", "color_id", 42, 99),
        ("sale_facts", "customer_id", 42, 88), ("sale_facts", "model_id", 41, 77)]


def test_lengths(tables):
    assert _set(A.audit_lengths(tables, NAMES)) == [
        ("brand_dim", "brand_name", 6, 31), ("color_dim", "color_name", 24, 21),
        ("customer_dim", "phone", 33, 26), ("model_dim", "model_name", 16, 51)]


def test_check_rules(tables):
    assert _set(A.audit_check_rules(tables, NAMES)) == [
        ("brand_dim", "chk_brand_name_not_empty", 4), ("color_dim", "chk_color_name_trim", 21),
        ("color_dim", "chk_color_name_trim", 23), ("customer_dim", "chk_name_present", 31),
        ("customer_dim", "chk_names_not_empty", 32), ("model_dim", "chk_gasoline_positive", 14),
        ("model_dim", "chk_model_name_not_empty", 14), ("sale_facts", "chk_discount_range", 41),
        ("sale_facts", "chk_discount_range", 42), ("sale_facts", "chk_price_positive", 41),
        ("sale_facts", "chk_price_positive", 42), ("sale_facts", "chk_sale_date_not_future", 41)]
    v1 = _set(A.audit_check_rules(tables, NAMES, require_origin_rule=True))
    assert ("brand_dim", "chk_origin_country_not_empty", 4) in v1 and len(v1) == 13


def test_summary_counts_every_rule(tables):
    short = {t: df for t, df in tables.items()}
    got = {(r["table_name"], r["rule"]): r["violations"] for r in A.audit_summary(short).collect()}
    assert len(got) == 33
    assert got[("sales", "primary_key")] == 1 and got[("brands", "unique_brand_name")] == 1
    assert got[("sales", "foreign_key_customer_id")] == 1 and got[("colors", "chk_color_name_trim")] == 2
    assert got[("customers", "length_first_name")] == 0
