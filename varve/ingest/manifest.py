"""A persisted manifest of the latest outcome per table and snapshot date, which avoids a full run log scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.ingest.runlog import ATTEMPT_ORDER
from varve.lake.keyed import KeyedTable
from varve.lake.paths import SNAPSHOT_KEYS
from varve.operators.latest import get_latest_rows

_OUTCOME_COLUMNS = ["attempt_id", "run_id", "started_at", "status", "row_count"]


class Manifest:
    """Track the latest attempt per snapshot, regardless of the order, duplication or batching of log records."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, _get_latest_attempts)

    def upsert(self, attempts: DataFrame) -> None:
        """Upsert ``attempts``. A stored record is replaced in full, and only by a later attempt."""
        self._table.upsert(_get_latest_attempts(attempts))

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_attempts(attempts: DataFrame) -> DataFrame:
    return get_latest_rows(
        attempts.select(*SNAPSHOT_KEYS, *_OUTCOME_COLUMNS), SNAPSHOT_KEYS, ATTEMPT_ORDER
    )
