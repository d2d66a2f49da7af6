"""Parquet tables with atomic, idempotent loads.

Overwriting a Parquet directory in place loses data if the job fails, and retrying an append creates duplicates.
Each load therefore writes to new directories and becomes visible only when its receipt is committed to the
table's journal.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerloom.functions.times import to_date, is_in_dates
from brokerloom.operators.columns import conform_to_schema, create_empty_df
from brokerloom.operators.merging import latest_per_key
from brokerloom.operators.screening import ValidationResult
from brokerloom.operators.skew import fits_single_task
from brokerloom.operators.totals import collect_distinct_dates
from brokerloom.periods import DateSelection
from brokerloom.schemas import DATE, extend_schema
from brokerloom.session import concurrent_partition_writers
from brokerloom.sources.files import Folder, ManagedFolders
from brokerloom.sources.receipts import Load, Part, Receipts

log = logging.getLogger(__name__)

LOAD_LOG_DIR = "_loads"
# Receipts for overwrites whose files have been written, whether or not they have been committed.
PREPARED_DIR = "_prepared"
# Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so a date column is stored alongside for data skipping.
DAY_COLUMN = "_event_day"
# Tombstone column in versioned tables: true when a version deletes its key.
REMOVED = "removed"
# Days per partition in a date-partitioned table. Use 1 when a single day fills many files.
PARTITION_DAYS_SETTING = "spark.brokerloom.folderDays"
DEFAULT_PARTITION_DAYS = 7
# The Unix epoch is a Thursday. This offset makes weekly partitions start on Mondays.
FIRST_MONDAY_EPOCH_DAY = 4
PERIOD, NO_PERIOD = "_period", "none"
ACCEPTED = "_accepted"
ROW_COUNT_SQL = "count(*) AS rows"

DataFrameFilter = Callable[[DataFrame], DataFrame]


class Table:
    """A Parquet table that supports one writer at a time.

    If ``schema`` is set, written rows are conformed to it by column name; otherwise the input columns are used.
    If ``dated_by`` is set, overwrites and rewrites are partitioned on that timestamp column (weekly by default),
    and date-filtered reads prune partitions. A write whose ``load_id`` was already committed in the same
    ``generation`` is a no-op that returns the existing receipt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        dated_by: str | None = None,
        generation: int = 0,
    ):
        self.spark = spark
        self.schema = schema
        self.dated_by = dated_by
        self.generation = generation
        self._folder = ManagedFolders(spark, path)
        self._receipts = Receipts(spark, self._folder / LOAD_LOG_DIR)

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first. Unlike a read or write, this opens every receipt."""
        return self._receipts.history()

    def finished(self, load_id: str | None) -> Load | None:
        """Return the receipt for ``load_id``, or None if it has not been committed."""
        return (
            None if load_id is None else self._receipts.finished(self._scoped(load_id))
        )

    def parts(self, days: DateSelection | None = None) -> list[Part]:
        """Return the active parts (data directories), optionally pruned to those that may contain ``days``."""
        return [
            part
            for part in self._receipts.parts()
            if days is None or part.may_hold(days)
        ]

    def write_count(self) -> int:
        """Return the number of committed loads."""
        return self._receipts.count()

    def row_count(self) -> int:
        """Return the stored row count from the latest receipt, without a scan. Includes all uncompacted versions."""
        last_load = self._receipts.last()
        return last_load.table_rows if last_load else 0

    def read(
        self,
        days: DateSelection | None = None,
        key_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``days``.

        ``key_filter`` runs before versions are deduplicated, so it must reference only key columns.
        """
        parts = self.parts(days)
        rows = self.read_parts(parts, days)
        rows = self._current(key_filter(rows) if key_filter else rows, parts)
        return (
            rows.drop(*versions["order"], REMOVED)
            if (versions := self._versions())
            else rows
        )

    def read_parts(
        self, parts: Sequence[Part], days: DateSelection | None = None
    ) -> DataFrame:
        """Read the given parts as stored, without deduplicating versions."""
        last_load = self._receipts.last()
        if last_load is None and self.schema is None:
            raise FileNotFoundError(f"No table at {self._folder.path}")
        stored_schema = (
            StructType.fromJson(last_load.schema) if last_load else self.schema
        )
        if not parts:
            return create_empty_df(self.spark, stored_schema)
        paths = [self._path_of(part) for part in parts]
        if days is None:
            return self.spark.read.schema(stored_schema).parquet(*paths)
        rows = self.spark.read.schema(
            extend_schema(stored_schema, **{DAY_COLUMN: DATE})
        ).parquet(*paths)
        # Files shared by ``start_from`` have no day column, so the timestamp must be filtered as well.
        pruned_rows = rows.filter(is_in_dates(DAY_COLUMN, days) | F.isnull(DAY_COLUMN))
        return pruned_rows.filter(is_in_dates(f"date({self.dated_by})", days)).drop(
            DAY_COLUMN
        )

    def replace(self, rows: DataFrame, load_id: str | None = None) -> Load:
        """Overwrite the table's schema and data. ``rows`` may be derived from this table."""
        return self.prepare_replacement(rows, load_id)()

    def prepare_replacement(
        self, rows: DataFrame, load_id: str | None = None
    ) -> Callable[[], Load]:
        """Stage the files for ``replace`` and return a commit callback. The table is unchanged until it is called."""
        if existing_load := self.finished(load_id):
            return lambda: existing_load
        load = self._write(rows, load_id, replaces=True)
        return lambda: self._record(load)

    def prepare_or_resume(self, rows: DataFrame, load_id: str) -> Callable[[], Load]:
        """Like ``prepare_replacement``, but reuse files that an interrupted run staged under the same ``load_id``."""
        if existing_load := self.finished(load_id):
            return lambda: existing_load
        prepared_receipts = Receipts(self.spark, self._folder / PREPARED_DIR)
        load = prepared_receipts.finished(self._scoped(load_id))
        if load is None or not all(
            self._folder.has(part.location) for part in load.parts
        ):
            load = self._write(rows, load_id, replaces=True)
            prepared_receipts.record(load)
        return lambda: self._record(load)

    def replace_screened(
        self,
        validation: ValidationResult,
        quarantine: Table,
        load_id: str | None = None,
    ) -> Load:
        """Overwrite this table with the accepted rows and ``quarantine`` with the rejected rows.

        A single write partitions the rows by validation outcome, so each row is computed once. The accepted
        partition is committed in place and only the rejected rows are read back. Intended for tables without a
        declared schema or date partitioning.
        """
        if existing_load := self.finished(load_id):
            return existing_load
        load_dir = self._folder.new_name()
        rows = validation.rows.withColumn(ACCEPTED, F.isnull("reason"))
        with concurrent_partition_writers(self.spark):
            total, accepted_count = self._save(
                rows,
                load_dir,
                [ROW_COUNT_SQL, f"count_if({ACCEPTED}) AS accepted"],
                [ACCEPTED],
            )
        accepted_dir, rejected_dir = (
            self._folder.name_inside(load_dir, f"{ACCEPTED}={value}")
            for value in ("true", "false")
        )

        if accepted_count < total:
            rejected_rows = self.spark.read.schema(validation.rows.schema).parquet(
                self._folder / rejected_dir
            )
        else:
            rejected_rows = validation.rows.limit(0)
        # Commit the quarantine first, so that this table's receipt implies both writes succeeded.
        quarantine.replace(ValidationResult(rejected_rows).rejected(), load_id)
        self._folder.remove_one(rejected_dir)

        parts = [Part(accepted_dir)] if accepted_count else []
        scoped_id = None if load_id is None else self._scoped(load_id)
        return self._record(
            Load(
                scoped_id,
                accepted_count,
                parts,
                accepted_count,
                validation.accepted().schema.jsonValue(),
                replaces=True,
            )
        )

    def append(
        self, rows: DataFrame, load_id: str | None = None, versions: dict | None = None
    ) -> Load:
        """Append rows without a shuffle and without modifying existing data.

        If ``versions`` is set, subsequent reads deduplicate on its ``keys``, keeping the latest row by its ``order``.
        """
        return self.finished(load_id) or self._record(
            self._write(rows, load_id, pending=True, versions=versions)
        )

    def rewrite(
        self,
        parts: Sequence[Part],
        rows: DataFrame,
        load_id: str | None = None,
        leaves_ids_unique: bool = False,
    ) -> Load:
        """Atomically replace the given parts with ``rows``, leaving all other parts unchanged."""
        if existing_load := self.finished(load_id):
            return existing_load
        replaced_count = self.read_parts(parts).count()
        load = self._write(rows, load_id)
        changes = {
            "retires": [part.location for part in parts],
            "table_rows": load.table_rows - replaced_count,
        }
        return self._record(
            replace(load, **changes, leaves_ids_unique=leaves_ids_unique)
        )

    def compact(self) -> None:
        """Compact pending parts into date partitions. Versions are merged only into the partitions for their dates."""
        parts = pending_parts = [part for part in self.parts() if part.is_pending]
        if self._versions():
            affected_parts = self.parts(
                collect_distinct_dates(self.read_parts(pending_parts), self.dated_by)
                if self.dated_by
                else None
            )
            parts = list(dict.fromkeys([*affected_parts, *pending_parts]))
        self.rewrite(parts, self._current(self.read_parts(parts), parts))

    def start_from(self, path: str) -> Load:
        """Initialize the table as a shallow clone of existing Parquet data. The source files must remain in place."""
        if self._receipts.last():
            raise FileExistsError(f"There is a table at {self._folder.path} already")
        rows = (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(path)
        count = rows.count()
        shared_part = Part(Folder(self.spark, path).uri())
        return self._record(
            Load(
                None,
                count,
                [shared_part],
                count,
                rows.schema.jsonValue(),
                replaces=True,
            )
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories that the table no longer references, for a retention policy to expire."""
        active_dirs = {part.location for part in self.parts()}
        written_dirs = (
            part.location
            for load in self.loads()
            for part in load.parts
            if not _is_shared(part)
        )
        return [
            self._folder / name
            for name in written_dirs
            if name not in active_dirs and self._folder.has(name)
        ]

    def discard_superseded(self) -> None:
        """Delete superseded and uncommitted directories written by this instance. Files from other runs are kept."""
        active_dirs = {part.location for part in self.parts()}
        self._folder.remove_own(
            keep=active_dirs | {location.partition("/")[0] for location in active_dirs}
        )

    def _scoped(self, load_id: str) -> str:
        return f"{self.generation}/{load_id}"

    def _versions(self) -> dict | None:
        last_load = self._receipts.last()
        return last_load and last_load.versions

    def _current(self, rows: DataFrame, parts: Sequence[Part]) -> DataFrame:
        versions = self._versions()
        if not versions or not any(part.is_pending for part in parts):
            return rows
        return latest_per_key(rows, versions["keys"], versions["order"]).filter(
            f"{REMOVED} IS NOT TRUE"
        )

    def _write(
        self,
        rows: DataFrame,
        load_id: str | None,
        replaces: bool = False,
        pending: bool = False,
        versions: dict | None = None,
    ) -> Load:
        """Write the data files and return their uncommitted receipt."""
        last_load = self._receipts.last()
        base_load = None if replaces else last_load
        versions = versions or (base_load and base_load.versions)
        if self.schema:
            version_fields = [
                field
                for field in rows.schema
                if versions and field.name in (*versions["order"], REMOVED)
            ]
            rows = conform_to_schema(rows, StructType([*self.schema, *version_fields]))
        base_schema = StructType.fromJson(base_load.schema) if base_load else []
        merged_schema = StructType(
            list({field.name: field for field in (*base_schema, *rows.schema)}.values())
        )
        count, parts = self._write_files(rows, pending)
        total = count + (base_load.table_rows if base_load else 0)
        scoped_id = None if load_id is None else self._scoped(load_id)
        return Load(
            scoped_id,
            count,
            parts,
            total,
            merged_schema.jsonValue(),
            replaces,
            versions=versions,
        )

    def _write_files(self, rows: DataFrame, pending: bool) -> tuple[int, list[Part]]:
        load_dir = self._folder.new_name()
        if not self.dated_by:
            (count,) = self._save(rows, load_dir, [ROW_COUNT_SQL])
            return count, [Part(load_dir, is_pending=pending)] if count else []

        rows = rows.withColumn(DAY_COLUMN, to_date(self.dated_by))
        day_sql = f"unix_date({DAY_COLUMN})"
        metrics = [
            ROW_COUNT_SQL,
            f"collect_set({day_sql}) AS days",
            f"count_if({day_sql} IS NULL) > 0 AS has_undated",
        ]
        if pending:
            count, days, has_undated = self._save(
                rows.sortWithinPartitions(DAY_COLUMN), load_dir, metrics
            )
            return count, (
                [_build_dated_part(load_dir, days, has_undated, is_pending=True)]
                if count
                else []
            )

        days_per_partition = int(
            self.spark.conf.get(PARTITION_DAYS_SETTING, str(DEFAULT_PARTITION_DAYS))
        )
        period = F.expr(
            f"coalesce(string(floor(({day_sql} - {FIRST_MONDAY_EPOCH_DAY}) / {days_per_partition})), '{NO_PERIOD}')"
        )
        rows = rows.withColumn(PERIOD, period)
        # Rebalancing splits skewed periods across tasks, but would write all partitions of a small table in one task.
        num_tasks = self.spark.sparkContext.defaultParallelism
        rows = (
            rows.repartition(num_tasks, PERIOD)
            if fits_single_task(rows)
            else rows.hint("rebalance", PERIOD)
        )
        count, days, has_undated = self._save(
            rows.sortWithinPartitions(PERIOD, DAY_COLUMN), load_dir, metrics, [PERIOD]
        )
        days_by_period = defaultdict(list, {NO_PERIOD: []} if has_undated else {})
        for epoch_day in days:
            days_by_period[
                (epoch_day - FIRST_MONDAY_EPOCH_DAY) // days_per_partition
            ].append(epoch_day)
        days_by_dir = {
            self._folder.name_inside(load_dir, f"{PERIOD}={key}"): part_days
            for key, part_days in days_by_period.items()
        }
        return count, [
            _build_dated_part(part_dir, part_days, has_undated=not part_days)
            for part_dir, part_days in sorted(days_by_dir.items())
        ]

    def _save(
        self,
        rows: DataFrame,
        load_dir: str,
        metrics: Sequence[str],
        partition_cols: Sequence[str] = (),
    ) -> list:
        """Write ``rows`` to a new directory and compute the SQL aggregates in ``metrics`` in the same pass."""
        observation = Observation()
        writer = rows.observe(observation, *map(F.expr, metrics)).write.partitionBy(
            list(partition_cols)
        )
        writer.parquet(self._folder / load_dir, compression="snappy")
        return list(observation.get.values())

    def _record(self, load: Load) -> Load:
        self._receipts.record(load)
        log.info(
            "%s: wrote %d rows, and now holds %d",
            self._folder.path,
            load.rows,
            load.table_rows,
        )
        return load

    def _path_of(self, part: Part) -> str:
        return part.location if _is_shared(part) else self._folder / part.location


def _build_dated_part(
    location: str, days: Sequence[int], has_undated: bool, is_pending: bool = False
) -> Part:
    """Build a part with min/max day bounds. If ``days`` is empty, the bounds form an empty range."""
    return Part(
        location, min(days, default=1), max(days, default=0), has_undated, is_pending
    )


def _is_shared(part: Part) -> bool:
    """Return whether a part references external files. Shared parts use a URI; owned parts use a relative path."""
    return ":" in part.location
