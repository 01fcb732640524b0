"""Continuous import of day documents and of manual entries.

Both streams first drop repeated keys with streaming state (``path`` for
documents, ``entry_id`` for entries).  The state has no watermark because a
resubmission may come months later; it holds one small entry per key, kept
on disk in the RocksDB state store, whatever store the session names for
other streams, and spread over the shuffle partitions.  Each
micro-batch is then checked and written with :func:`write_batch`, so every
key is appended exactly once even across failures and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.entries import accepted_crimes, check_entries, entry_results, ENTRY_COLUMNS
from blotter.plans.ingest import check_documents, crime_elements, imported_rows, quarantine_rows, spread
from blotter.schema import DEFAULT_YEAR
from blotter.session import RECOMMENDED_CONF
from blotter.sources.tables import as_stored_crimes
from blotter.streaming.sinks import write_batch, write_load

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query copies the session's settings when it starts.
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def import_days_stream(documents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                       crime_path: str, imported_path: str, quarantine_path: str, checkpoint: str,
                       year: int = DEFAULT_YEAR, available_now: bool = False,
                       processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Import day documents as they arrive.

    ``documents`` streams ``path, content, modified_at`` rows.  Per batch the
    valid documents' crimes go to ``crime_path`` (stored layout) and, with
    their source path, to ``imported_path``; invalid files go to
    ``quarantine_path`` with their reason.  A path is imported once; a copy
    re-sent under another path is a new file.
    """
    unique = documents.dropDuplicates(["path"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_documents(spread(batch), year).persist()
        try:
            write_batch(quarantine_rows(checked), quarantine_path, batch_id)
            rows = imported_rows(crime_elements(checked), descriptions, jurisdictions).persist()
            write_batch(rows, imported_path, batch_id)
            write_load(as_stored_crimes(rows.drop("path")), crime_path, checkpoint, batch_id)
            rows.unpersist()
        finally:
            checked.unpersist()

    return _start(unique, handle, checkpoint, available_now, processing_time, name)


def insert_crimes_stream(entries: DataFrame, crime_path: str, results_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = False, processing_time: str | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Validate and append manual entries as they are keyed in.

    Per batch the insert result of each new entry goes to ``results_path``,
    accepted entries' crime rows to ``crime_path`` and rejected entries,
    unchanged with their reason, to ``quarantine_path``.
    """
    unique = entries.dropDuplicates(["entry_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_entries(batch).persist()
        try:
            results = entry_results(checked)
            write_batch(results, results_path, batch_id)
            write_load(as_stored_crimes(accepted_crimes(results)), crime_path, checkpoint, batch_id)
            write_batch(checked.where("reject_reason IS NOT NULL").select(*ENTRY_COLUMNS, "reject_reason"),
                        quarantine_path, batch_id)
        finally:
            checked.unpersist()

    return _start(unique, handle, checkpoint, available_now, processing_time, name)
