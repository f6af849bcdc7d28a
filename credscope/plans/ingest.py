"""Resumable batch ingest of a drop of device capture files.

One run:

1. lists the numbered files (names only), keeps the contiguous run from
   ``start`` up to the first missing number, and skips every file the
   ledger already names, whatever its outcome;
2. validates the pending files (content is read for those only);
3. inserts each new device id once: ids already stored are skipped, and
   within the run the lowest file number wins;
4. appends one child row per list element of every valid file, repeats and
   nulls kept, even when the id already existed;
5. records one ledger outcome per processed file (error text cut to 1,000
   characters); invalid files add no data rows and do not stop the run.

The pending files are cut into batches by file number.  Each batch writes
its data tables and its ledger rows (as concurrent Spark jobs), then a
commit marker; only committed batches are visible (see ``Store``), so the
ledger never names a file whose rows are not visible, and a run stopped at
any point is simply started again: finished batches are skipped through the
ledger and a half-written batch is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.record_json import MAX_ERROR_CHARS
from credscope.operators.files import DEFAULT_START, contiguous_run, file_number, numbered_listing, validate_files
from credscope.plans.concurrency import run_all
from credscope.plans.store import Store
from credscope.schemas import CHILD_KINDS, CHILD_VALUE_COLUMN
from credscope.session import stored_once

RECORD_FIELDS = ("device_ip_addr", "timestamp", "country", "keyboard")


def first_records(valid: DataFrame) -> DataFrame:
    """(id, 4 scalars, filename): one row per id, from its lowest-numbered file.

    ``min_by`` is a partial aggregate, so an id repeated across very many
    files costs one row per map task before the shuffle.
    """
    winner = valid.groupBy("id").agg(F.min_by(F.struct(*RECORD_FIELDS, "filename"), "file_no").alias("w"))
    return winner.select("id", *[F.col(f"w.{f}").alias(f) for f in RECORD_FIELDS], F.col("w.filename"))


def new_records(valid: DataFrame, stored_records: DataFrame) -> DataFrame:
    """The first records of the ids that are not stored yet."""
    return first_records(valid).join(stored_records.select("id"), "id", "left_anti")


def child_rows(valid: DataFrame, kind: str, stored_child: DataFrame) -> DataFrame:
    """(id, record_id, <value>, filename, position) for every element of one list.

    New ids count on from the largest stored one, with gaps: unique, whatever the
    file numbers are.  ``valid`` is stored, so a repeated task gives the same ids.
    """
    exploded = valid.select("filename", "file_no", F.col("id").alias("record_id"),
                            F.posexplode(kind).alias("position", "value"))
    base = stored_child.agg((F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).alias("b")).scalar()
    return exploded.select(
        (base + F.monotonically_increasing_id()).alias("id"),
        "record_id",
        F.col("value").alias(CHILD_VALUE_COLUMN[kind]),
        "filename",
        F.col("position").cast("int").alias("position"))


def ledger_outcomes(validated: DataFrame, now=None) -> DataFrame:
    """(filename, processed_at, success, error_msg) for the processed files."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return validated.select(
        "filename", ts.alias("processed_at"), F.col("is_valid").alias("success"),
        F.substring("error_msg", 1, MAX_ERROR_CHARS).alias("error_msg"))


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger after a run: old rows of files not processed now, plus this run's outcomes."""
    kept = ledger.join(outcomes.select("filename"), "filename", "left_anti")
    return kept.unionByName(outcomes.select(*ledger.columns))


class IngestStopped(RuntimeError):
    """Raised by the ``stop_after_tables`` hook to emulate a run killed mid-batch."""


def ingest_drop(store: Store, record_files: DataFrame, start: int = DEFAULT_START,
                max_files_per_batch: int | None = None, max_batches: int | None = None,
                now=None, stop_after_tables: int | None = None) -> DataFrame:
    """Load the drop into ``store``; returns (files_seen, records_inserted, files_with_errors).

    ``max_files_per_batch`` cuts the run into batches of consecutive file
    numbers, each committed on its own; ``max_batches`` ends the run early
    (a later run resumes).  ``stop_after_tables`` makes the first batch
    stop after writing that many tables, without its ledger or commit.
    """
    run_id = uuid.uuid4().hex
    numbered = numbered_listing(record_files)
    run = contiguous_run(numbered, start).select("filename", "file_no")
    size = max_files_per_batch or (1 << 62)
    run = run.withColumn("chunk", F.floor((F.col("file_no") - F.lit(start)) / F.lit(size)).cast("long"))
    chunks = run.groupBy("chunk").agg(F.count(F.lit(1)).alias("files"), F.min("file_no").alias("first"),
                                      F.max("file_no").alias("last")).orderBy("chunk").collect()
    for done, chunk in enumerate(chunks[:max_batches]):
        contents = _pending_contents(record_files, store.table("processed_files"), chunk["first"], chunk["last"])
        _ingest_batch(store, store.next_batch(), run_id, contents, chunk["files"], now,
                      stop_after_tables if done == 0 else None)
    return store.commits().where(F.col("run_id") == F.lit(run_id)).agg(
        F.coalesce(F.sum("files_seen"), F.lit(0)).cast("long").alias("files_seen"),
        F.coalesce(F.sum("records_inserted"), F.lit(0)).cast("long").alias("records_inserted"),
        F.coalesce(F.sum("files_with_errors"), F.lit(0)).cast("long").alias("files_with_errors"))


def pending_contents(record_files: DataFrame, ledger: DataFrame, start: int = DEFAULT_START) -> DataFrame:
    """Listing rows of the files that a run from ``start`` would load."""
    run = contiguous_run(numbered_listing(record_files), start).agg(F.max("file_no").alias("last")).first()
    return _pending_contents(record_files, ledger, start, start - 1 if run["last"] is None else run["last"])


def _pending_contents(record_files: DataFrame, ledger: DataFrame, first: int, last: int) -> DataFrame:
    """Listing rows numbered ``first`` to ``last`` that the ledger does not name.

    Files are picked by their number.  Only the ledger's numbers within that range are joined, so file
    contents are not shuffled to find the pending ones.
    """
    def numbered(files: DataFrame) -> DataFrame:
        return files.withColumn("_no", file_number()).where(F.col("_no").between(first, last))

    named = stored_once(numbered(ledger.select("filename")).select("_no"), "ledger-numbers")
    return numbered(record_files).join(named, "_no", "left_anti").drop("_no")


def _ingest_batch(store: Store, batch: int, run_id: str, contents: DataFrame, files_seen: int, now,
                  stop_after_tables: int | None) -> None:
    validated = validate_files(contents).checkpoint(eager=True)
    valid = validated.where(F.col("is_valid"))
    outputs = [("records", new_records(valid, store.table("records")))]
    outputs += [(kind, child_rows(valid, kind, store.table(kind))) for kind in CHILD_KINDS]
    outputs.append(("processed_files", ledger_outcomes(validated, now)))
    if stop_after_tables is not None:
        for name, df in outputs[:stop_after_tables]:
            store.write_increment(batch, name, df, run_id)
        raise IngestStopped(f"stopped after writing {stop_after_tables} tables of batch {batch}")
    run_all([lambda n=name, d=df: store.write_increment(batch, n, d, run_id) for name, df in outputs])
    inserted, errors = run_all([lambda: store.attempt_rows("records", batch, run_id).count(),
                                lambda: validated.where(~F.col("is_valid")).count()])
    store.commit(batch, run_id, files_seen, inserted, errors)


def retry_failed_files(store: Store, record_files: DataFrame, now=None, stop_after_tables: int | None = None) -> DataFrame:
    """Load files again that failed before; (filename, loaded, record_inserted, child_rows) for each.

    Takes the numbered files of the drop that the ledger records as failed,
    wherever their numbers lie, and loads them by the rules of :func:`ingest_drop`
    in one batch, which also replaces their ledger rows.  Until that batch is committed nothing of
    it counts, so a stopped run is simply started again; files that load now are never taken a second time.
    """
    failed = stored_once(store.table("processed_files").where(~F.col("success")).select("filename"), "failed-files")
    contents = record_files.where(file_number().isNotNull()).join(failed, "filename", "left_semi")
    batch = store.next_batch()
    _ingest_batch(store, batch, uuid.uuid4().hex, contents, numbered_listing(contents).count(), now, stop_after_tables)
    rows = None
    for kind in CHILD_KINDS:
        part = store.increments(kind, [batch]).select("filename")
        rows = part if rows is None else rows.union(part)
    added = rows.groupBy("filename").agg(F.count("*").alias("child_rows"))
    inserted = store.increments("records", [batch]).select("filename", F.lit(True).alias("record_inserted"))
    return store.increments("processed_files", [batch]).select("filename", F.col("success").alias("loaded")) \
        .join(inserted, "filename", "left").join(added, "filename", "left") \
        .select("filename", "loaded", F.coalesce("record_inserted", F.lit(False)).alias("record_inserted"),
                F.coalesce("child_rows", F.lit(0).cast("long")).alias("child_rows"))
