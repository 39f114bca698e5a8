"""Every job that has reference SQL returns exactly what DuckDB computes from it."""

import pytest

from motorlake.plans import jobs
from motorlake.reference_sql import available, reference_sql
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same_rows, duck

NAMES = [n for n in available() if n != "parsed_staging"] + ["parse_staging"]

#: Ids whose values are up to the job, which the SQL leaves out.
OPEN_IDS = {"build_sales": ["sale_id"], "build_sales_v1": ["sale_id"], "merge_sales_into_published": ["sale_id"],
            "upsert_customers_from_staging": ["customer_id"]}


def _sql(name: str) -> str:
    return reference_sql("parsed_staging" if name == "parse_staging" else name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, where):
    data_dir = odd_dir() if where == "odd" else sf_dir(where)
    found, tables, sql = getattr(jobs, f"{name}_job")(spark, data_dir), duck(data_dir), _sql(name)
    open_ids = OPEN_IDS.get(name, [])
    assert_same_rows(found.drop(*open_ids), tables, sql)
    for column in open_ids:
        assert found.count() == found.select(column).distinct().count()
