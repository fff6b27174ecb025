"""Read source tables from the application database over parallel JDBC connections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lagledger.sources.days import Days
from lagledger.sources.histograms import HistogramBin, Value, equi_depth_boundaries
from lagledger.sources.schemas import SLOW_LOG, Table

# Maps MySQL's built-in slow log to the declared columns, converting TIME durations to microseconds.
MYSQL_SLOW_LOG = """(
    SELECT start_time, sql_text, db, rows_sent, rows_examined,
           CAST(FLOOR(TIME_TO_SEC(query_time)) * 1000000 + MICROSECOND(query_time) AS SIGNED) AS query_time,
           CAST(FLOOR(TIME_TO_SEC(lock_time)) * 1000000 + MICROSECOND(lock_time) AS SIGNED) AS lock_time
    FROM mysql.slow_log
) slow_log"""


@dataclass(frozen=True)
class Database:
    """Connection settings for a database that holds the source tables.

    ``relations`` optionally maps a table name to a different table, or to a parenthesised, aliased subquery
    that returns the declared columns. ``properties`` holds the JDBC connection properties, including
    ``user`` and ``password``. Each table is read in up to ``connections`` range partitions.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(
        self,
        spark: SparkSession,
        table: Table,
        days: Days = Days(),
        for_reports: bool = False,
    ) -> DataFrame:
        """Read a whole table, range-partitioned by its ID column, or by its time column if it has no IDs.

        Each partition holds roughly the same number of rows for ``days`` regardless of skew, so filtering on those
        days leaves no connection idle. The histogram queries are pushed down, so only aggregates are transferred.
        """
        unpartitioned_df = self._load(spark, self.relation(table))
        schema = table.check(unpartitioned_df.schema, for_reports)
        column = (
            table.id_column if table.id_column in schema.names else table.time_column
        )
        if (
            self.connections < 2
            or days.is_empty
            or not (boundaries := self._cuts(spark, table, column, days))
        ):
            return unpartitioned_df
        predicates = [
            f"({column} < {boundaries[0]} OR {column} IS NULL)",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]
        return self._load(spark, self.relation(table), predicates)

    def relation(self, table: Table) -> str:
        """Return the table name or subquery to use in the FROM clause."""
        is_mysql_log = table is SLOW_LOG and self.url.startswith(
            ("jdbc:mysql:", "jdbc:mariadb:")
        )
        return self.relations.get(
            table.name, MYSQL_SLOW_LOG if is_mysql_log else table.name
        )

    def _cuts(
        self, spark: SparkSession, table: Table, column: str, days: Days
    ) -> list[str]:
        from_clause = (
            f"FROM {self.relation(table)} WHERE {_date_predicate(table, days)}"
        )
        aggregates = f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS n_values"

        def query_histogram(
            bins: Sequence[HistogramBin], edges: Sequence[Value]
        ) -> list[HistogramBin]:
            predicate = " OR ".join(
                f"{column} BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}"
                for low, high, _ in bins
            )
            binned_query = f"(SELECT {column}, {_bin_index_sql(column, edges)} AS band {from_clause} AND ({predicate})) banded"
            counts_df = self._load(
                spark,
                f"(SELECT {aggregates} FROM {binned_query} GROUP BY band) histogram",
            )
            return [
                HistogramBin(low, high, int(n_rows))
                for low, high, n_rows in counts_df.collect()
            ]

        low, high, n_values, n_rows = self._load(
            spark, f"(SELECT {aggregates}, COUNT(*) AS n_rows {from_clause}) whole"
        ).first()
        if not n_values:
            return []
        boundaries = equi_depth_boundaries(
            HistogramBin(low, high, int(n_values)),
            query_histogram,
            self.connections,
            int(n_rows - n_values),
        )
        return list(map(_sql_literal, boundaries))

    def _load(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


def _date_predicate(table: Table, days: Days) -> str:
    conditions = ["1 = 1"]
    if days.first:
        conditions.append(f"{table.time_column} >= {_sql_literal(days.first)}")
    if days.last:
        conditions.append(
            f"{table.time_column} < {_sql_literal(days.last + timedelta(days=1))}"
        )
    return " AND ".join(conditions)


def _bin_index_sql(column: str, edges: Sequence[Value], offset: int = 0) -> str:
    """Build a portable SQL expression that bins a number or timestamp by binary search over sorted ``edges``."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    left_sql = _bin_index_sql(column, edges[:middle], offset)
    right_sql = _bin_index_sql(column, edges[middle + 1 :], offset + middle + 1)
    return f"CASE WHEN {column} < {_sql_literal(edges[middle])} THEN {left_sql} ELSE {right_sql} END"


def _sql_literal(value: int | date) -> str:
    """Format a value as a SQL literal, using the portable JDBC escape syntax for dates and timestamps."""
    if not isinstance(value, date):
        return str(value)
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return f"{{ts '{timestamp.isoformat(' ')}'}}"
