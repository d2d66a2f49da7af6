"""Tables that support incremental micro-batch updates without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructType

from brokerloom.operators.columns import conform_to_schema
from brokerloom.operators.totals import collect_distinct_dates
from brokerloom.periods import DateSelection
from brokerloom.schemas import BIGINT, extend_schema
from brokerloom.session import cached
from brokerloom.sources.receipts import Load
from brokerloom.sources.table import REMOVED, DataFrameFilter, Table
from brokerloom.sources.warehouse import Warehouse

MAX_PENDING_LOADS = 64


def append_batch(
    table: Table, rows: DataFrame, load_id: str, versions: dict | None = None
) -> Load:
    """Append a micro-batch, compacting the table first if it has reached ``MAX_PENDING_LOADS``.

    Files superseded by a compaction are retained until the next one, for long-running readers.
    """
    if (
        not table.finished(load_id)
        and sum(part.is_pending for part in table.parts()) >= MAX_PENDING_LOADS
    ):
        table.discard_superseded()
        table.compact()
    return table.append(rows, load_id, versions)


class KeyedTable:
    """Upserts into a table with one current row per key. Reading the table by name returns only current rows.

    For each key, the row with the highest ``version_schema`` values is current; otherwise the last write wins.
    If set, ``dated_by`` must be a key column, so that all versions of a key fall on the same date.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        version_schema: StructType | None = None,
        dated_by: str | None = None,
    ):
        ordering_schema = extend_schema(
            version_schema or StructType(), _change_no=BIGINT
        )
        self.table = warehouse.table(name, schema, dated_by)
        self._stored = StructType([*schema, *ordering_schema]).add(
            REMOVED, BooleanType()
        )
        self._versions = {"keys": list(keys), "order": ordering_schema.names}

    def apply(self, changes: DataFrame, load_id: str) -> None:
        """Upsert one row per changed key. A row with ``removed`` set to true deletes its key."""
        versioned_changes = changes.withColumn(
            "_change_no", F.lit(self.table.write_count())
        )
        append_batch(
            self.table,
            conform_to_schema(versioned_changes, self._stored),
            load_id,
            self._versions,
        )

    def read(
        self,
        dates: DateSelection | None = None,
        row_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        return self.table.read(dates, row_filter)


class DeduplicatedTable:
    """A table that stores each distinct row once, no matter how late a duplicate arrives.

    Duplicates share a timestamp, so a batch is compared only with the stored row hashes for its own dates.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, time: str):
        self.table = warehouse.table(
            name, extend_schema(schema, _digest=BinaryType()), dated_by=time
        )

    def admit(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Append and return previously unseen rows. Replaying a ``load_id`` returns the same rows again."""
        load = self.table.finished(load_id) or self._append_unseen(rows, load_id)
        return self.table.read_parts(load.parts).drop("_digest")

    def _append_unseen(self, rows: DataFrame, load_id: str) -> Load:
        row_json = F.to_json(
            F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        distinct_rows = rows.distinct().withColumn(
            "_digest", F.unhex(F.sha2(row_json, 256))
        )
        if not self.table.row_count():
            return append_batch(self.table, distinct_rows, load_id)
        with cached(distinct_rows):
            existing_digests = self.table.read(
                collect_distinct_dates(distinct_rows, self.table.dated_by)
            ).select("_digest")
            return append_batch(
                self.table,
                distinct_rows.join(existing_digests, "_digest", "left_anti"),
                load_id,
            )
