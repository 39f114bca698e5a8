import os

import pytest

from motorlake.schemas import STAGING_SCHEMA
from motorlake.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session


# Hand-written staging rows. Every name, phone and car is made up for the tests.
GOLDEN_ROWS = [
    (1, "Tesla Model 3, red", "null", 40000.00, "2022-01-15", "Ann Lee", "+1-555-0101", "20", "USA"),
    (2, "Tesla Model 3, red", "null", 40000.00, "2022-01-15", "Ann Lee", "+1-555-0101", "20", "USA"),
    (3, "Tesla Model 3, blue", "", 42000.01, "2022-01-20", "Ann Lee", " +1-555-0101 ", "0", "USA"),
    (4, "BMW F80, black", "8.3", 60000.02, "2021-06-01", "Dr. Bo Kim", "001-555-0102", "20", "Germany"),
    (5, "BMW F80, red", "8.30", 55000.00, "2022-03-05", "Ann Lee", "+44-555-0103", "", "Germany"),
    (6, "Porsche 911, grey", "12", 90000.00, "2022-03-09", "Cy Fox", "+1-555-0104", "10", None),
    (7, "Lada Vesta, green", "7.3", 12000.00, "2022-05-01", "Di Roe", "null", "null", "Russia"),
    (8, "Kia Rio,white", "6.1", 15000.00, "2022-07-01", "Ed Poe", "+1-555-0105", "5", "South Korea"),
    (9, "Land Rover Defender, green", "9.9", 70000.005, "2023-2-7", "Cy Fox", "+1-555-0104", None, "UK"),
    (10, "null", None, 1.00, "2022-08-01", "Fay Orr", "", "0", None),
    (11, "BMW F80, black", "8.3", None, None, "Dr. Bo Kim", "001-555-0102", "0", "Germany"),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, STAGING_SCHEMA)
