"""Money rounding: the fast cents path agrees with the exact 15-digit decimal path."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from motorlake.functions.numeric import cents_from_double_15_digits, cents_of_price, round_ratio_half_away


def _expected(x: float) -> int:
    # 15 significant digits, then half away from zero to cents
    d = Decimal(f"{x:.15g}")
    return int((d * 100).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def test_fast_cents_match_exact(spark):
    rnd = random.Random(7)
    values = [70000.005, -0.005, 0.004, 0.005, 1.005, 2.675, 99999999.995, 123456789.0, 1e-9, -42000.015]
    values += [round(rnd.uniform(-1e5, 1e6), 3) for _ in range(3000)]
    values += [round(rnd.uniform(0, 1e4), 2) * 1.25 for _ in range(2000)]   # 20% discounts undone
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", cents_of_price(F.col("x")).alias("fast"),
                    (cents_from_double_15_digits(F.col("x")) * 100).cast("long").alias("exact")).collect()
    for row in got:
        assert row["fast"] == row["exact"] == _expected(row["x"]), row


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 3), (0, 4)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_away(F.col("n"), F.col("d"))).collect()]
    assert got == [3, -3, 2, -2, 0, 0]
