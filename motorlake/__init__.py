"""motorlake: normalize, audit and report on car-shop sales with Spark.

The library turns a flat, loosely typed staging feed of car sales into brand, model,
color and customer dimensions plus a sales fact table, audits those tables against
key, length and business-rule constraints before publishing them, and answers reports
on prices, discounts, purchase histories and data completeness.

Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
