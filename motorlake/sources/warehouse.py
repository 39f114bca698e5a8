"""The published warehouse: each load is a folder of tables, and the last complete one counts.

Spark's own writers make every file. A load becomes visible by one row that is appended to a small
table of loads after all its tables were written, so a load that fails or stops leaves the old
tables as they were. Tables that only ever grow, such as the staging feed, stand beside the loads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.schemas import WAREHOUSE_SCHEMAS
from motorlake.session import new_run_id


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _loads(self) -> list[tuple[int, str, list[str]]]:
        """(version, folder, tables) of each complete load, the latest last."""
        loads = self._open(f"{self.root}/loads", "version int, folder string, tables array<string>")
        return sorted(tuple(r) for r in loads.collect()) if loads is not None else []

    def _open(self, path: str, schema=None) -> DataFrame | None:
        try:
            return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self) -> list[int]:
        return [version for version, *_ in self._loads()]

    def path(self, table: str) -> str:
        """Where a table is: in the latest load, or beside the loads."""
        *_, folder, tables = (self._loads() or [("", [])])[-1]
        return f"{self.root}/{folder}/{table}" if table in tables else f"{self.root}/standing/{table}"

    def has(self, table: str) -> bool:
        return self._open(self.path(table), WAREHOUSE_SCHEMAS.get(table)) is not None

    def read(self, table: str) -> DataFrame:
        found = self._open(self.path(table), WAREHOUSE_SCHEMAS.get(table))
        if found is None:
            raise KeyError(f"there is no table {table!r} under {self.root}")
        return found

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Replace the last load's tables by these, all together; return the load's version.

        Of loads that run at the same time, readers see one or the other, never a mix.
        """
        version = max(self.versions(), default=0) + 1
        folder = f"tables/{version}-{new_run_id()}"
        for name, df in tables.items():
            _with_defaults(name, df).write.parquet(f"{self.root}/{folder}/{name}")
        self._make_visible(version, folder, list(tables))
        return version

    def _make_visible(self, version: int, folder: str, tables: list[str]) -> None:
        row = self.spark.createDataFrame([(version, folder, tables)], "version int, folder string, tables array<string>")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table, which is created beside the loads if there is none."""
        _with_defaults(table, rows).write.mode("append").parquet(self.path(table))

    def create_tables(self) -> int:
        """Publish the five tables without rows, unless there is a load already."""
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
        return max(self.versions(), default=0) or self.publish(empty)


def _with_defaults(table: str, rows: DataFrame) -> DataFrame:
    """A sale without a discount has none."""
    return rows.withColumn("discount", F.lit(0.0)) if table == "sales" and "discount" not in rows.columns else rows
