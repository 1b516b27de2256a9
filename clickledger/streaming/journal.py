"""Persistent journal of streaming query lifecycle events and batch metrics."""

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from clickledger.schema import BATCH_KEY, Fields, to_ddl, empty_frame
from clickledger.sources.files import Location

log = logging.getLogger(__name__)

# `note` is 'started', 'batch', 'skipped' (nothing read or written), 'stopped' or 'failed'.
# Jobs populate `batch_date` and `admitted_rows` through observed metrics of the same names. Rows
# that Spark rereads after executor loss are counted again in `input_rows` and `admitted_rows`.
JOURNAL_RECORD: Fields = BATCH_KEY | {
    "note": "string",
    "noted_at": "timestamp",
    "batch_date": "date",
    "input_rows": "bigint",
    "admitted_rows": "bigint",
    "written_rows": "bigint",
    "state_rows": "bigint",
    "late_keys": "bigint",
    "watermark": "timestamp",
    "duration_ms": "bigint",
    "error": "string",
}

DELIVERY_TIMEOUT_SECONDS = 60


class JournalError(RuntimeError):
    """Raised when expected journal records are missing."""


def _store(
    directory: Location, run_id: int, name: str, values: dict[str, object]
) -> None:
    now = datetime.now(UTC)
    record = {"run_id": run_id, "noted_at": now.isoformat(), **values}
    (directory / now.date().isoformat() / f"{run_id}-{name}.json").write_text_once(
        json.dumps(record)
    )


class Journal:
    """Stores records as small JSON files, with one directory per day.

    Each batch records its written row count before it commits. Spark's progress metrics arrive
    asynchronously, and the two records are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def read(self) -> DataFrame:
        if not self.location.exists():
            return empty_frame(self.spark, JOURNAL_RECORD)
        records_df = self.spark.read.json(
            self.location.path, to_ddl(JOURNAL_RECORD), recursiveFileLookup=True
        )
        # Use min to prefer 'batch' over 'skipped', and because metrics can only overcount input.
        agg_exprs = [
            (F.min if name in ("note", "input_rows") else F.max)(name).alias(name)
            for name in JOURNAL_RECORD
            if name not in BATCH_KEY
        ]
        batches_df = (
            records_df.filter("batch_id IS NOT NULL")
            .groupBy(*BATCH_KEY)
            .agg(*agg_exprs)
        )
        return records_df.filter("batch_id IS NULL").unionByName(batches_df)

    def note_written(
        self, run_id: int, batch_id: int, rows: int, **extra_values: object
    ) -> None:
        record_type = "batch" if rows else "skipped"
        values = {"note": record_type, "batch_id": batch_id, "written_rows": rows}
        _store(self.location, run_id, f"written-{batch_id}", values | extra_values)

    @contextmanager
    def recording(self, query_name: str, run_id: int) -> Iterator["Recorder"]:
        """Record events for the named query, which must start and stop within the context."""
        recorder = Recorder(self.location, query_name, run_id)
        self.spark.streams.addListener(recorder)
        try:
            yield recorder
        finally:
            all_events_received = recorder.await_last_event()
            self.spark.streams.removeListener(recorder)
        if not all_events_received:
            raise JournalError(f"the last measurements of {query_name} did not arrive")


class Recorder(StreamingQueryListener):
    """Writes one query's listener events to the journal and the log."""

    def __init__(self, directory: Location, query_name: str, run_id: int):
        self.folder = directory
        self.query_name = query_name
        self.run_id = run_id
        self.written_rows: dict[int, int] = {}
        self._written_in_total = 0
        self._start_id = None
        self._ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._start_id = event.runId
            self._store(f"start-{event.runId}", note="started")

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._start_id:
            return
        # Sinks that report no row count, such as the archive, write one row per input row.
        rows_written = self.written_rows.pop(progress.batchId, progress.numInputRows)
        self._written_in_total += rows_written
        observed_metrics = {}
        state_operators = progress.stateOperators
        for metrics in progress.observedMetrics.values():
            observed_metrics |= metrics.asDict()
        self._store(
            f"batch-{progress.batchId}",
            note="batch" if progress.numInputRows or rows_written else "skipped",
            batch_id=progress.batchId,
            input_rows=progress.numInputRows,
            written_rows=rows_written,
            state_rows=sum(op.numRowsTotal for op in state_operators),
            late_keys=sum(op.numRowsDroppedByWatermark for op in state_operators),
            watermark=progress.eventTime.get("watermark"),
            duration_ms=progress.batchDuration,
            **observed_metrics,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId != self._start_id:
            return
        try:
            self._store(
                f"stop-{event.runId}",
                note="failed" if event.exception else "stopped",
                written_rows=self._written_in_total,
                error=event.exception,
            )
        finally:
            self._ended.set()

    def await_last_event(self) -> bool:
        """Wait for the termination event if the query started. Return False on timeout.

        Listener events are delivered on another thread and can arrive after the query has stopped.
        """
        return not self._start_id or self._ended.wait(DELIVERY_TIMEOUT_SECONDS)

    def _store(self, name: str, **values: object) -> None:
        values = {key: value for key, value in values.items() if value is not None}
        log.info("%s: %s", self.query_name, values)
        _store(self.folder, self.run_id, name, values)
