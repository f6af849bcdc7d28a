"""Take a faulty delivery of device files back out of a store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.operators.files import file_number, validate_files
from credscope.plans.ingest import RECORD_FIELDS, first_records
from credscope.plans.store import WITHDRAWN, Store
from credscope.schemas import CHILD_KINDS
from credscope.session import stored_once

OUTCOMES = "withdrawal_outcomes"


def withdraw_delivery(store: Store, record_files: DataFrame, since, until) -> DataFrame:
    """Undo the valid files that the store loaded from a delivery, by the time they were last changed.

    ``since`` counts, ``until`` does not.  The tables end as if these files had been
    invalid: their child rows go, and a record that one of them gave is taken
    from the lowest-numbered other loaded file with its id, or goes too.  Ledger rows stay, so
    later runs skip the files.  Files of the snapshot below the store are not touched.

    Returns one row per id in the files: (id, record_outcome, child_rows_removed), with the
    outcome 'kept', 'replaced' or 'removed'.  Nothing is deleted: the names of the files and the new
    records are committed as one batch, and readers leave out the rows of
    withdrawn files.  A stopped run has no effect and is started again.
    """
    loaded = store.increments("processed_files")
    loaded = store.table("processed_files").limit(0) if loaded is None else loaded.where("success")
    names = loaded.select("filename").distinct()
    gone_before = store.increments(WITHDRAWN)
    if gone_before is not None:
        names = names.join(gone_before.select("filename"), "filename", "left_anti")
    numbers = names.agg(F.min(file_number()).alias("first"), F.max(file_number()).alias("last")).first()
    parsed = validate_files(record_files.where(file_number().between(numbers["first"], numbers["last"])),
                            keep=("modified_at",))
    chosen = (F.col("modified_at") >= F.lit(since).cast("timestamp")) & (F.col("modified_at") < F.lit(until).cast("timestamp"))
    files = stored_once(parsed.where("is_valid").select("filename", "file_no", "id", *RECORD_FIELDS, chosen.alias("chosen"))
                        .join(names, "filename", "left_semi"), "loaded-files")
    withdrawn = files.where("chosen").select("filename")

    def rows_of(name: str) -> DataFrame:
        rows = store.increments(name)
        return (store.table(name).withColumn("filename", F.lit("")) if rows is None else rows) \
            .join(withdrawn, "filename", "left_semi")

    lost = stored_once(rows_of("records").select("id"), "lost-records")
    replacements = first_records(files.where(~F.col("chosen")).join(lost, "id", "left_semi"))
    batch, run_id = store.next_batch(), uuid.uuid4().hex
    store.write_increment(batch, WITHDRAWN, withdrawn, run_id)
    store.write_increment(batch, "records", replacements, run_id)
    replaced = store.attempt_rows("records", batch, run_id).select("id", F.lit("replaced").alias("new"))

    removed = None
    for kind in CHILD_KINDS:
        part = rows_of(kind).select(F.col("record_id").alias("id"))
        removed = part if removed is None else removed.union(part)
    outcomes = files.where("chosen").select("id").distinct() \
        .join(lost.withColumn("old", F.lit("removed")), "id", "left").join(replaced, "id", "left") \
        .join(removed.groupBy("id").agg(F.count("*").alias("n")), "id", "left") \
        .select("id", F.coalesce("new", "old", F.lit("kept")).alias("record_outcome"),
                F.coalesce("n", F.lit(0).cast("long")).alias("child_rows_removed"))
    store.write_increment(batch, OUTCOMES, outcomes, run_id)
    store.commit(batch, run_id, 0, 0, 0)
    return store.attempt_rows(OUTCOMES, batch, run_id)
