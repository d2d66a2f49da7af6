"""Directory layout of the warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from brokerloom.books import BrokerTables
from brokerloom.periods import DayRange
from brokerloom.schemas import ENTITIES
from brokerloom.sources.files import Folder, Journal
from brokerloom.sources.table import LOAD_LOG_DIR, Table


class Warehouse:
    """The ``users``, ``deposits`` and ``trades`` tables under one root, plus snapshots, quarantine and reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}
        self._resets = Journal(spark, f"{self.root}/_resets")
        self.generation = self._resets.length()

    def start_generation(self) -> None:
        """Start a new generation of load IDs so that previously committed loads and batches can be reprocessed."""
        self._resets.write(self.generation, {"generation": self.generation + 1})
        self.generation += 1
        for table in self._tables.values():
            table.generation = self.generation

    def table(
        self, name: str, schema: StructType | None = None, dated_by: str | None = None
    ) -> Table:
        """Return the table at ``name`` under the root. The three core tables always use their declared schemas."""
        if name not in self._tables:
            if name in ENTITIES:
                schema = ENTITIES[name].schema
                dated_by = None if name == "users" else ENTITIES[name].time
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", schema, dated_by, self.generation
            )
        elif schema and not self._tables[name].schema:
            self._tables[name].schema, self._tables[name].dated_by = schema, dated_by
        return self._tables[name]

    def table_names(self) -> list[str]:
        """List the names of all tables that have been written."""
        root = Folder(self.spark, self.root)
        names = []
        for name in root.names():
            candidates = (
                [name]
                if root.has(f"{name}/{LOAD_LOG_DIR}")
                else [f"{name}/{child}" for child in root.names(name)]
            )
            names += [
                table for table in candidates if root.has(f"{table}/{LOAD_LOG_DIR}")
            ]
        return names

    def raw_snapshot(self, name: str) -> Table:
        """Return the table that holds a report's exports as untyped strings."""
        return self.table(f"raw/{name}")

    def clean_snapshot(self, name: str) -> Table:
        """Return the table that holds the typed rows of a raw snapshot."""
        return self.table(f"clean/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the table that holds a job's rejected records and their rejection reasons."""
        return self.table(f"quarantine/{name}")

    def report(self, name: str) -> Table:
        """Return a report table that a job writes alongside its main output."""
        return self.table(f"reports/{name}")

    def books(self, fact_days: DayRange | None = None) -> BrokerTables:
        """Read the three core tables, optionally filtering the fact tables to rows created within ``fact_days``."""
        facts = {
            name: self.table(name).read(fact_days) for name in ("deposits", "trades")
        }
        return BrokerTables(self.table("users").read(), **facts)
