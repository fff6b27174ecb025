"""Schema definitions and schema validation for the source tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DayTimeIntervalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Log columns that the five reports don't use.
NON_REPORT_COLUMNS = (
    "audit_id",
    "call_id",
    "logged_at",
    "lock_time",
    "rows_sent",
    "rows_examined",
)
# Duration columns in microseconds, which a source may also provide as intervals.
_MICROSECOND_COLUMNS = ("query_time", "lock_time")


class SourceError(Exception):
    """A source table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Table:
    """A source table definition.

    ``id_column`` is never null. It is unique in a lookup table; in a log, rows with the same ID are exact
    duplicates. ``time_column`` holds the event start time and is set only for logs. ``user_column`` holds the
    user ID.
    """

    name: str
    schema: StructType
    id_column: str | None = None
    time_column: str | None = None
    user_column: str | None = None

    def check(
        self,
        actual_schema: StructType,
        for_reports: bool = False,
        error_suffix: str = "",
    ) -> StructType:
        """Validate ``actual_schema`` against the declared one. With ``for_reports``, only report columns are required.

        Narrower integer types and extra columns are allowed. Returns the declared columns that are present.
        Timezone-aware timestamps and intervals keep their source types and must be converted by the reader.
        """
        actual_types = {field.name.lower(): field.dataType for field in actual_schema}
        validated_schema = StructType()
        for field in self.schema:
            actual = actual_types.get(field.name)
            expected = field.dataType
            is_tz_aware = (actual, expected) == (TimestampType(), TimestampNTZType())
            if (
                is_tz_aware
                or field.name in _MICROSECOND_COLUMNS
                and isinstance(actual, DayTimeIntervalType)
            ):
                validated_schema.add(field.name, actual)
            elif (
                actual == expected
                or expected == LongType()
                and isinstance(actual, IntegralType)
            ):
                validated_schema.add(field)
            elif actual is not None:
                mismatch = f"{actual.simpleString()}, not {expected.simpleString()}"
                raise SourceError(
                    f"{self.name}.{field.name} is {mismatch}{error_suffix}"
                )
            elif not (for_reports and field.name in NON_REPORT_COLUMNS):
                raise SourceError(
                    f"{self.name} has no column {field.name}{error_suffix}"
                )
        return validated_schema


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USERS = Table(
    "users",
    _schema(user_id=LongType(), first_name=StringType(), last_name=StringType()),
    id_column="user_id",
    user_column="user_id",
)

SAVED_QUERIES = Table(
    "saved_queries",
    _schema(query_id=LongType(), title=StringType()),
    id_column="query_id",
)

# time_to_finish is in milliseconds. A null query_id marks an ad hoc query.
QUERY_AUDIT = Table(
    "query_audit",
    _schema(
        audit_id=LongType(),
        query_id=LongType(),
        run_by=LongType(),
        time_of_exec=TimestampNTZType(),
        time_to_finish=LongType(),
        query_sql=StringType(),
        logged_at=TimestampNTZType(),
    ),
    id_column="audit_id",
    time_column="time_of_exec",
    user_column="run_by",
)

API_CALLS = Table(
    "api_calls",
    _schema(
        call_id=LongType(),
        user_id=LongType(),
        method=StringType(),
        url=StringType(),
        call_start_time=TimestampNTZType(),
        call_end_time=TimestampNTZType(),
        logged_at=TimestampNTZType(),
    ),
    id_column="call_id",
    time_column="call_start_time",
    user_column="user_id",
)

# query_time and lock_time are in microseconds.
SLOW_LOG = Table(
    "slow_log",
    _schema(
        start_time=TimestampNTZType(),
        query_time=LongType(),
        sql_text=BinaryType(),
        db=StringType(),
        lock_time=LongType(),
        rows_sent=LongType(),
        rows_examined=LongType(),
    ),
    time_column="start_time",
)

LOGS = (QUERY_AUDIT, API_CALLS, SLOW_LOG)
LOOKUPS = (USERS, SAVED_QUERIES)
TABLES = (*LOGS, *LOOKUPS)
