"""Normalize parsed staging rows into brands, models, colors, customers and sales.

Each row of the feed gives a tagged key for every table it contributes to (brand, model key,
color, customer, purchase). The distinct keys are stored, and every table is derived from them.
Brands, models and colors are few, so each task that reads the feed already drops their repeats.
Purchases hardly repeat, so they are compared only after they were shuffled.

Tables with ids look up each purchase as it is read: ids stand for its names from then on, and
repeated purchases are dropped by the shuffle that also numbers the sales.

Two flavours exist. ``natural_tables`` and the ``*_rows`` functions return natural-key tables
without ids: reports need nothing more. ``build_dimensions`` and ``build_all`` add dense ids (see
``keys``): one job numbers all four dimensions, and sales are stored once, with their ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.keys import distinct_rows, number_in_order, number_rows
from motorlake.operators.parse import (
    brand_usable, color_usable, model_usable, phone_usable, sale_usable,
)
from motorlake.schemas import SALE_NATURAL_KEY, WAREHOUSE_SCHEMAS
from motorlake.session import materialize

BRAND_KEY = ["brand_name", "origin_country"]
MODEL_KEY = ["brand_name", "origin_country", "model_name", "gasoline_consumption"]
COLOR_KEY = ["color_name"]
TUPLE_COLUMNS = ["brand_name", "model_name", "gasoline_consumption", "color_name", "phone",
                 "price", "discount", "sale_date"]


# ----------------------------------------------------------------- natural-key rows
def model_rows(keys: DataFrame, brands: DataFrame) -> DataFrame:
    """Attach every brand row of equal name to each model key (a brand with two origins
    gives its models twice). Carries ``brand_id`` when ``brands`` has it."""
    brand_cols = [c for c in ("brand_id", "brand_name", "origin_country") if c in brands.columns]
    return keys.join(brands.select(*brand_cols), "brand_name")


def customer_rows(parsed: DataFrame) -> DataFrame:
    """Distinct (first_name, last_name, phone) of rows with a usable phone."""
    return parsed.where(phone_usable()).select("first_name", "last_name", "phone").distinct()


def resolve_sales(tuples: DataFrame, models: DataFrame, customers: DataFrame,
                  colors: DataFrame | None = None) -> DataFrame:
    """Resolve purchases to model, color and customer rows (all inner joins).

    Models match on brand_name, model_name and consumption (nulls equal), colors on
    name and customers on phone. ``colors`` may be omitted when it holds every usable
    color of the feed (a join would only confirm what the tuple filter already did).
    Id columns of the dimensions are carried when present.
    """
    m_ids = [c for c in ("model_id", "brand_id") if c in models.columns]
    m = models.select(F.col("brand_name").alias("_m_brand"), F.col("model_name").alias("_m_model"),
                      F.col("gasoline_consumption").alias("_m_cons"), "origin_country", *m_ids)
    joined = tuples.join(
        m,
        (F.col("brand_name") == F.col("_m_brand")) & (F.col("model_name") == F.col("_m_model"))
        & F.col("gasoline_consumption").eqNullSafe(F.col("_m_cons")),
    ).drop("_m_brand", "_m_model", "_m_cons")
    if colors is not None:
        joined = joined.join(colors, "color_name")
    # The customer side is as large as the feed: a shuffled join, where adaptive
    # execution splits the partition of a hot phone (a fleet buyer) across tasks.
    joined = joined.join(customers, "phone")
    id_cols = [c for c in ("model_id", "customer_id", "color_id") if c in joined.columns]
    return joined.select(*id_cols, *SALE_NATURAL_KEY)


KEY_FIELDS = [
    ("brand_name", "string"), ("origin_country", "string"), ("model_name", "string"),
    ("gasoline_consumption", "double"), ("color_name", "string"), ("first_name", "string"),
    ("last_name", "string"), ("phone", "string"), ("price", "decimal(10,2)"), ("discount", "double"),
    ("sale_date", "date"),
]


def normalization_keys(parsed: DataFrame, require_origin: bool = False, kinds: list[str] | None = None,
                       store: bool = True, keep_sale: Column | None = None) -> DataFrame:
    """The distinct keys of all five tables, tagged by ``kind``, from one pass.

    Kinds: ``brand`` (brand_name, origin_country), ``model`` (brand_name, model_name,
    consumption), ``color``, ``customer`` (first_name, last_name, phone) and ``sale``
    (the purchase columns). The result is written once to the shared checkpoint folder
    (``store``), so every table built from it reads a small materialized set. ``kinds``
    limits the keys to some tables, ``keep_sale`` the purchases to those of one report.
    """
    brand_ok = brand_usable()
    if require_origin:
        brand_ok = brand_ok & F.col("brand_origin").isNotNull()
    few = {
        "brand": (brand_ok, {"brand_name": "brand_name", "origin_country": "brand_origin"}),
        "model": (brand_usable() & model_usable() & ~F.col("bad_consumption"),
                  {"brand_name": "brand_name", "model_name": "model_name",
                   "gasoline_consumption": "gasoline_consumption"}),
        "color": (color_usable(), {"color_name": "color_name"}),
    }
    few = {k: v for k, v in few.items() if kinds is None or k in kinds}
    found = [_key_rows(parsed, few).distinct()] if few else []
    if kinds is None or "customer" in kinds:
        found.append(_tagged("customer", customer_rows(parsed)))
    if kinds is None or "sale" in kinds:
        found.append(_tagged("sale", distinct_rows(purchases(parsed, keep_sale))))
    keys = reduce(DataFrame.unionByName, found)
    # Folders per kind: reading one table's keys prunes the others' files.
    return materialize(keys, "normalization-keys", partition_by=["kind"]) if store else keys


def purchases(parsed: DataFrame, keep_sale: Column | None = None) -> DataFrame:
    """The purchase of each row that becomes a sale, repeats included."""
    usable = sale_usable() if keep_sale is None else sale_usable() & keep_sale
    return _key_rows(parsed, {"sale": (usable, {c: c for c in TUPLE_COLUMNS})}).select(*TUPLE_COLUMNS)


def _tagged(kind: str, rows: DataFrame) -> DataFrame:
    fields = [(F.col(name) if name in rows.columns else F.lit(None).cast(dtype)).alias(name) for name, dtype in KEY_FIELDS]
    return rows.select(F.lit(kind).alias("kind"), *fields)


def _key_rows(parsed: DataFrame, columns: dict[str, tuple[Column, dict[str, str]]]) -> DataFrame:
    """A row for each kind of key whose condition a parsed row meets, with the columns given for that kind.

    The conditions are tested after ``stack``, or Spark would parse a row once to test it and again to read it.
    """
    flags = parsed.select("*", *[cond.alias(f"_ok_{kind}") for kind, (cond, _) in columns.items()])
    args = []
    for kind, (_, mapping) in columns.items():
        args.append(f"'{kind}', _ok_{kind}")
        for name, dtype in KEY_FIELDS:
            source = mapping.get(name)
            args.append(f"`{source}`" if source else f"CAST(NULL AS {dtype})")
    names = ", ".join(["kind", "_ok"] + [n for n, _ in KEY_FIELDS])
    stacked = flags.select(F.expr(f"stack({len(columns)}, {', '.join(args)}) AS ({names})"))
    return stacked.where(F.col("_ok")).drop("_ok")


def _of(keys: DataFrame, kind: str, cols: list[str]) -> DataFrame:
    return keys.where(F.col("kind") == kind).select(*cols)


@dataclass
class NaturalTables:
    """The five tables as natural-key rows, without ids."""
    brands: DataFrame
    models: DataFrame
    colors: DataFrame
    customers: DataFrame
    sales: DataFrame


def natural_tables(parsed: DataFrame, require_origin: bool = False) -> NaturalTables:
    keys = normalization_keys(parsed, require_origin)
    brands = _of(keys, "brand", BRAND_KEY)
    models = model_rows(_of(keys, "model", ["brand_name", "model_name", "gasoline_consumption"]), brands)
    colors = _of(keys, "color", COLOR_KEY)
    customers = _of(keys, "customer", ["first_name", "last_name", "phone"])
    sales = resolve_sales(_of(keys, "sale", TUPLE_COLUMNS), models, customers)
    return NaturalTables(brands, models, colors, customers, sales)


def weighted_sales(purchases: DataFrame, brands: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct purchases with ``times``, the number of sales rows that each one gives.

    A purchase gives one for every brand row of its name and every customer row of its
    phone. Averages need only that number, so purchases are never multiplied out.
    """
    origins = brands.groupBy("brand_name").agg(F.count("*").alias("_origins"))
    names = customers.groupBy("phone").agg(F.count("*").alias("_names"))
    # Spark cannot know that brands are few, and would shuffle the purchases by their brand.
    rows = purchases.join(F.broadcast(origins), "brand_name").join(names, "phone")
    return rows.withColumn("times", F.col("_origins") * F.col("_names")).drop("_origins", "_names")


def feed_purchases(parsed: DataFrame, require_origin: bool = False, keep_sale: Column | None = None) -> DataFrame:
    """The feed's ``weighted_sales``, for purchases that ``keep_sale`` selects."""
    keys = normalization_keys(parsed, require_origin, kinds=["brand", "customer", "sale"], keep_sale=keep_sale)
    return weighted_sales(_of(keys, "sale", TUPLE_COLUMNS), _of(keys, "brand", BRAND_KEY),
                          _of(keys, "customer", ["first_name", "last_name", "phone"]))


# ------------------------------------------------------------------ tables with ids
#: The columns that order the ids of every dimension; each table uses some and leaves the others null.
ID_ORDER = ["brand_name", "origin_country", "model_name", "gasoline_consumption", "color_name", "phone", "first_name", "last_name"]
#: Published table to the kind of its keys and its columns after the id.
DIMENSIONS = {
    "brands": ("brand", "brand_id", BRAND_KEY),
    "models": ("model", "model_id", MODEL_KEY),
    "colors": ("color", "color_id", COLOR_KEY),
    "customers": ("customer", "customer_id", ["first_name", "last_name", "phone"]),
}


def number_dimensions(keys: DataFrame, tables: list[str]) -> dict[str, DataFrame]:
    """Number the rows of all these tables in one pass, each from 1 on."""
    rows = keys.where(F.col("kind").isin([DIMENSIONS[t][0] for t in tables if t != "models"])).select("kind", *ID_ORDER)
    if "models" in tables:
        found = model_rows(_of(keys, "model", ["brand_name", "model_name", "gasoline_consumption"]), _of(keys, "brand", BRAND_KEY))
        rows = rows.unionByName(found.withColumn("kind", F.lit("model")), allowMissingColumns=True)
    numbered = number_in_order(rows, "_id", ID_ORDER, within="kind")
    built = {t: numbered.where(F.col("kind") == kind).select(F.col("_id").alias(id_col), *columns)
             for t, (kind, id_col, columns) in DIMENSIONS.items() if t in tables}
    if "models" in tables:
        brands = built["brands"].select("brand_id", F.col("brand_name").alias("_brand"), F.col("origin_country").alias("_origin"))
        own_brand = (F.col("brand_name") == F.col("_brand")) & F.col("origin_country").eqNullSafe(F.col("_origin"))
        built["models"] = built["models"].join(brands, own_brand).select(
            "model_id", "model_name", "brand_id", "brand_name", "origin_country", "gasoline_consumption")
    # Stored by themselves, the small tables have a known size, so that joins with them shuffle no sales.
    return {t: table if t == "customers" else materialize(table, t) for t, table in built.items()}


def build_dimensions(parsed: DataFrame, tables: list[str], require_origin: bool = False) -> dict[str, DataFrame]:
    """The given tables of brands, models, colors and customers, with ids in the order of their names.

    Customers are ordered by phone. Models need brands.
    """
    keys = normalization_keys(parsed, require_origin, kinds=[DIMENSIONS[t][0] for t in tables])
    return number_dimensions(keys, tables)


@dataclass
class BuiltTables:
    """The five tables with ids, as the load builds them, before any audit."""
    brands: DataFrame
    models: DataFrame
    colors: DataFrame
    customers: DataFrame
    sales: DataFrame  # with the names behind their ids
    facts: DataFrame  # the sales with ids only


def build_all(parsed: DataFrame, require_origin: bool = False) -> BuiltTables:
    """Build the five tables."""
    built = build_dimensions(parsed, list(DIMENSIONS), require_origin)
    resolved = resolve_sales(purchases(parsed), built["models"], built["customers"], built["colors"])
    return with_sales(built, resolved)


def with_sales(built: dict[str, DataFrame], resolved: DataFrame) -> BuiltTables:
    """Add the sales, given as rows with the ids of their model, customer and color, of which each counts once."""
    # Ids stand for all names while the sales are shuffled and numbered.
    key = ["model_id", "customer_id", "color_id", "price", "discount", "sale_date"]
    facts = number_rows(resolved, "sale_id", key, repeats=True)
    # Customers first: theirs is the only large join, and its rows are shorter without the other names.
    sales = facts.join(built["customers"], "customer_id").join(built["models"].drop("brand_id"), "model_id").join(built["colors"], "color_id")
    return BuiltTables(**built, sales=sales.select("sale_id", "model_id", "customer_id", "color_id", *SALE_NATURAL_KEY), facts=facts)


def published_columns(built: BuiltTables) -> dict[str, DataFrame]:
    """The built tables with only the columns the warehouse publishes."""
    tables = {**vars(built), "sales": built.facts}
    return {table: tables[table].select(*schema.names) for table, schema in WAREHOUSE_SCHEMAS.items()}
