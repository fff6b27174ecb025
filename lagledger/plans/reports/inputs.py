"""Input checksums used to detect when a daily digest must be recomputed.

A day's inputs are all log rows that started on that day, plus the users and saved queries they reference.
"""

import json
from collections.abc import Collection
from datetime import date
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from lagledger.session import run_concurrently
from lagledger.sources import LOGS, LOOKUPS, TABLES, Logs, Table
from lagledger.sources.schemas import API_CALLS, QUERY_AUDIT, SAVED_QUERIES, USERS
from lagledger.sources.store import LOG_DATE, hash_sum, start_day

# Each log's foreign key columns and the lookup tables they reference.
_FOREIGN_KEYS = (
    (QUERY_AUDIT, {"run_by": USERS, "query_id": SAVED_QUERIES}),
    (API_CALLS, {"user_id": USERS}),
)


class DayInputs(NamedTuple):
    """Checksums of a day's logs and report settings (``logs``) and of the referenced lookup rows (``named``).

    ``lookups`` covers the full lookup tables. If both it and ``logs`` are unchanged, ``named`` is also unchanged.
    """

    logs: str
    named: str
    lookups: str

    def give_same_digest(self, other: "DayInputs | None") -> bool:
        return other is not None and (self.logs, self.named) == (
            other.logs,
            other.named,
        )


def compute_current_inputs(
    logs: Logs,
    days: Collection[date],
    settings: object,
    previous_inputs: dict[date, DayInputs],
) -> dict[date, DayInputs]:
    """Compute the current input checksums for the given days.

    Logs are joined to the lookup tables only for days that may differ from ``previous_inputs``, so no rows are read
    from an unchanged store.
    """
    logs = logs.on_days(days)
    table_checksums = dict(
        zip(TABLES, run_concurrently(logs.spark, logs.checksums, TABLES))
    )
    lookup_checksum = _checksum([table_checksums[table].get(None) for table in LOOKUPS])
    log_checksums = {
        day: _checksum([settings, *(table_checksums[log].get(day) for log in LOGS)])
        for day in days
    }

    unchanged = {
        day: old
        for day, old in previous_inputs.items()
        if (old.logs, old.lookups) == (log_checksums.get(day), lookup_checksum)
    }
    if not (stale_days := log_checksums.keys() - unchanged.keys()):
        return unchanged
    logs = logs if len(stale_days) == len(log_checksums) else logs.on_days(stale_days)
    ref_checksums = _referenced_row_checksums(logs)
    recomputed = {
        day: DayInputs(
            log_checksums[day],
            _checksum([by_day.get(day) for by_day in ref_checksums]),
            lookup_checksum,
        )
        for day in stale_days
    }
    return unchanged | recomputed


def _referenced_row_checksums(logs: Logs) -> list[dict[date, str]]:
    """Sum the hashes of the lookup rows referenced by the logs, per lookup table and day."""
    # Deduplicating leaves each ID at most once per day and table, which prevents join key skew.
    refs_df = reduce(
        DataFrame.union,
        (_referenced_ids(logs, log, columns) for log, columns in _FOREIGN_KEYS),
    ).distinct()
    for table in LOOKUPS:
        # Both joins use the same join key, so tables too large to broadcast share one shuffle of the IDs.
        join_condition = (col("lookup") == LOOKUPS.index(table)) & (
            col("id") == col(table.id_column)
        )
        refs_df = refs_df.join(logs.read(table), join_condition, "left")
    matched_df = refs_df.dropna(
        how="all", subset=[table.id_column for table in LOOKUPS]
    )
    checksums_df = matched_df.groupBy("lookup", LOG_DATE).agg(
        *(hash_sum(table.schema.names) for table in LOOKUPS)
    )
    checksums_by_table = [{} for _ in LOOKUPS]
    for lookup_index, day, *hashes in checksums_df.collect():
        checksums_by_table[lookup_index][day] = hashes[lookup_index]
    return checksums_by_table


def _referenced_ids(
    logs: Logs, log: Table, foreign_keys: dict[str, Table]
) -> DataFrame:
    """Unpivot a log's foreign keys into rows of log date, ``lookup`` table index and ``id``, in a single scan."""
    stack_args = (
        arg
        for column, table in foreign_keys.items()
        for arg in (lit(LOOKUPS.index(table)), col(column))
    )
    ids = stack(lit(len(foreign_keys)), *stack_args).alias("lookup", "id")
    return (
        logs.read(log).select(start_day(log).alias(LOG_DATE), ids).dropna(subset="id")
    )


def _checksum(values: list) -> str:
    return sha256(json.dumps(values).encode()).hexdigest()[:32]
