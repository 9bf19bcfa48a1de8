"""The append-only results table ``(id, city, average_temperature)``.

The table is the rows already stored (any number of base folders, read
only) plus the folders this library appended, one per append. Appends
never update or delete a row: new rows get serial ids above every stored
id, and rows that break the table's constraints are set aside first. An
append is tagged; repeating an append with the same tag replaces that
append's rows, so a retried run does not add rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import cut_lineage
from ..operators.constraints import result_rule_violations
from ..operators.serial import next_id, with_serial_id
from ..schemas import RESULTS_DDL

RESULT_COLUMNS = ["id", "city", "average_temperature"]


class AppendOnlyResults:
    def __init__(self, spark: SparkSession, base_paths: list[str], append_dir: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_dir = append_dir.rstrip("/")

    def create_table(self, name: str) -> str:
        """Create the namespace and the table ``name`` if absent, and make it show all rows, also later ones."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
        if self._appended() is None:
            none = self.spark.createDataFrame([], RESULTS_DDL)
            none.write.mode("overwrite").parquet(f"{self.append_dir}/append=none")
        parts = [f"SELECT {', '.join(RESULT_COLUMNS)} FROM parquet.`{p}`" for p in [*self.base_paths, self.append_dir]]
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")
        return name

    def _appended(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{RESULTS_DDL}, append STRING").parquet(self.append_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, excluding: str | None = None) -> DataFrame:
        """The whole table; ``excluding`` leaves out one tagged append."""
        table = self.spark.read.schema(RESULTS_DDL).parquet(*self.base_paths) if self.base_paths else None
        appended = self._appended()
        if appended is not None:
            if excluding is not None:
                appended = appended.where(F.col("append") != F.lit(excluding))
            appended = appended.select(*RESULT_COLUMNS)
            table = appended if table is None else table.unionByName(appended)
        if table is None:
            return self.spark.createDataFrame([], RESULTS_DDL)
        return table

    def append(self, rows: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
        """Validate ``rows`` and append the valid ones with serial ids.

        ``rows`` needs ``city`` and ``average_temperature`` and may carry
        more columns (kept in the returned frame). Returns ``(written,
        refused)``: written rows with their new ``id``, and refused rows
        with their ``violations``.
        """
        # Validate once and pin the result, so the written and the refused
        # rows come from one computation and ids see fixed partitions.
        checked = cut_lineage(rows.withColumn("violations", result_rule_violations()))
        ok = checked.where(F.size("violations") == 0).drop("violations")
        refused = checked.where(F.size("violations") > 0)
        start = next_id(self.read(excluding=tag))
        with_ids = with_serial_id(ok, start, stable=True)
        with_ids.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(
            f"{self.append_dir}/append={tag}"
        )
        return with_ids, refused
