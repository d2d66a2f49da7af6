"""Container for the three core tables used by most reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class BrokerTables:
    """A platform's customers, cash transactions (including withdrawals) and trades."""

    users: DataFrame
    deposits: DataFrame
    trades: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"users": self.users, "deposits": self.deposits, "trades": self.trades}

    def sql(self, statement: str) -> DataFrame:
        """Register ``users``, ``deposits`` and ``trades`` as temporary views and run a Spark SQL statement."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)
        return self.users.sparkSession.sql(statement)
