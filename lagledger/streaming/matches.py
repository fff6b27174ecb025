"""Streaming join of slow statements to audited queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from lagledger.functions.numbers import floor_to_multiple
from lagledger.functions.times import from_micros
from lagledger.operators.copies import count_duplicates, expand_copies
from lagledger.operators.sieve import Sieve
from lagledger.operators.tiles import tiled_join
from lagledger.plans.statements.attribution import (
    MATCH_TOLERANCE,
    matchable_audit_rows,
    matchable_statements,
)
from lagledger.sinks.scratch import (
    Output,
    materialize,
    materialize_with_total,
    output_folder,
)
from lagledger.sinks.tables import AppendTable, collect_distinct_days
from lagledger.sources.folder import StreamingSource, Folder
from lagledger.sources.schemas import QUERY_AUDIT, SLOW_LOG
from lagledger.streaming.runner import run_stream

_MATCH_SCHEMA = (
    "start_time timestamp_ntz, db string, query_time bigint, audit_id bigint, query_id bigint, run_by bigint, "
    "log_date date"
)
_TOLERANCE_OFFSETS = (-MATCH_TOLERANCE, MATCH_TOLERANCE)
_BIN_WIDTH = 2 * MATCH_TOLERANCE


def stream_statement_matches(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store every pair of a slow statement and an audit row with the same SQL text, at most two seconds apart.

    Rows from both logs are persisted in ``seen``, partitioned by date and with their text fingerprinted. A match
    is emitted by the batch that contains its second row, from either side and however late it arrives. Duplicates
    are collapsed into one row with a count for the join, then expanded into separate matches in the result.
    """
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_statement_matches"
    seen_table = AppendTable(
        output_dir / "seen",
        f"text binary, at bigint, copies bigint, {_MATCH_SCHEMA}",
        "log_date",
    )
    matches_table = AppendTable(output_dir / "table", _MATCH_SCHEMA, "log_date")
    event_time = col("at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table.append(batch_id, count_duplicates(batch_df))
        new_df = seen_table.read_batch(batch_id)
        # Skip the lookback for the first batch: it has no prior rows, and by default holds the whole backlog.
        prior_df, n_prior_statements = (
            _find_prior_candidates(seen_table, batch_id, new_df)
            if batch_id
            else (new_df.limit(0), 0)
        )
        matches_df = _match_statements_to_audit_rows(
            new_df, new_df.unionByName(prior_df)
        )
        if n_prior_statements:
            matches_df = matches_df.unionByName(
                _match_statements_to_audit_rows(prior_df, new_df)
            )
        matches_table.append(batch_id, expand_copies(materialize(matches_df)))

    statements_df = matchable_statements(stream_source.read(SLOW_LOG))
    audit_df = matchable_audit_rows(stream_source.read(QUERY_AUDIT))
    events_df = statements_df.dropna(subset="text").unionByName(
        audit_df, allowMissingColumns=True
    )
    run_stream(
        stream_source,
        events_df.withColumn("log_date", from_micros(event_time).cast("date")),
        output_dir,
        process_batch,
        every,
    )
    return matches_table.read().drop("log_date", "batch")


def _find_prior_candidates(
    seen_table: AppendTable, batch_id: int, new_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the rows from prior batches that may match ``new_df``, and the number of statements among them."""
    event_time = col("at")
    candidate_days = explode(
        array(
            *(
                from_micros(event_time + offset).cast("date")
                for offset in _TOLERANCE_OFFSETS
            )
        )
    )
    prior_df = seen_table.read_before(
        batch_id,
        collect_distinct_days(new_df.select(candidate_days.alias("day")), "day"),
    )
    key_filter = Sieve(
        new_df.select("text", _explode_candidate_bins(event_time)), "text", "cell"
    )
    return materialize_with_total(
        key_filter.passing(prior_df, "text", floor_to_multiple(event_time, _BIN_WIDTH)),
        count("start_time"),
    )


def _match_statements_to_audit_rows(
    left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    """Join the statements in ``left_df`` to the audit rows in ``right_df``.

    The join key is the text plus a four-second time bin, which spreads a very common text across the day to limit
    skew. A burst within a single bin is split further by the tiled join.
    """
    event_time = col("at")
    statements_df = left_df.filter(col("start_time").isNotNull()).select(
        "text",
        _explode_candidate_bins(event_time),
        event_time,
        "copies",
        "log_date",
        "start_time",
        "db",
        "query_time",
    )
    audit_df = right_df.filter(col("start_time").isNull()).select(
        "text",
        floor_to_multiple(event_time, _BIN_WIDTH).alias("cell"),
        event_time.alias("sent_at"),
        col("copies").alias("sent_copies"),
        "audit_id",
        "query_id",
        "run_by",
    )
    return (
        tiled_join(statements_df, audit_df, ["text", "cell"])
        .filter(F.abs(event_time - col("sent_at")) <= MATCH_TOLERANCE)
        .withColumn("copies", col("copies") * col("sent_copies"))
        .drop("text", "cell", "at", "sent_at", "sent_copies")
    )


def _explode_candidate_bins(event_time: Column) -> Column:
    return explode(
        array(
            *(
                floor_to_multiple(event_time + offset, _BIN_WIDTH)
                for offset in _TOLERANCE_OFFSETS
            )
        )
    ).alias("cell")
