"""Streaming jobs over drop-listing rows.

Every job validates files with the same rules as the batch path
(``validate_files``) and counts a repeated listing once.  Repeats are
removed within a micro-batch by name and across micro-batches either by a
watermarked streaming deduplication on (filename, landing time) or, for the
ingest stream, by the store's ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credscope.functions.columns import country_clean, present, utc_hour_start
from credscope.operators.facts import DEFAULT_WEAK_THRESHOLD
from credscope.operators.files import distinct_listing, file_number, validate_files
from credscope.plans.ingest import child_rows, ledger_outcomes
from credscope.plans.store import Store
from credscope.schemas import CHILD_KINDS
from credscope.session import stored_once
from credscope.streaming.epochs import EpochSink, query_id, run_available_now


def _distinct_files(stream: DataFrame) -> DataFrame:
    """Numbered files of the stream, each listed name once, however late it lands.

    The state holds every name seen, and nothing else: a time limit on it would drop late files.
    """
    return stream.where(file_number().isNotNull()).dropDuplicates(["filename"])


def _valid(files: DataFrame) -> DataFrame:
    """Validated fields of valid files, keeping the landing time."""
    return validate_files(files, dedupe=False, keep=("modified_at",)).where(F.col("is_valid"))


def password_frequency(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """(password, occurrences, devices) over all files of the stream.

    Each micro-batch writes per-(token, id) row counts; the final result sums
    them and counts distinct ids, so a device seen in two batches counts once.
    """
    sink = EpochSink(stream.sparkSession, out_dir)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        tokens = validate_files(batch, dedupe=False).where(F.col("is_valid")).select(
            "id", F.explode("passwords").alias("password")).where(present("password"))
        sink.write(epoch, "tokens", tokens.groupBy("password", "id").agg(F.count(F.lit(1)).alias("n")))

    run_available_now(_distinct_files(stream).writeStream.foreachBatch(per_batch), checkpoint)
    parts = sink.read("tokens")
    if parts is None:
        return stream.sparkSession.createDataFrame([], "password string, occurrences bigint, devices bigint")
    return parts.groupBy("password").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count_distinct("id").alias("devices"))


def _blocks(epoch: int, down_to: int = 0) -> list[int]:
    """The stored totals that together cover epochs ``down_to`` to ``epoch - 1``.

    Epoch n stores totals of itself and of up to n earlier epochs, by the lowest set bit of n + 1, so few need to be read.
    """
    found = []
    while epoch > down_to:
        found.append(epoch - 1)
        epoch &= epoch - 1
    return found


def weak_password_alerts(stream: DataFrame, initial_counts: DataFrame, out_dir: str, checkpoint: str,
                         threshold: int = DEFAULT_WEAK_THRESHOLD) -> DataFrame:
    """(password, crossing_file, crossed_at): the file after which a token first exceeds ``threshold``.

    ``initial_counts`` (password, initial) holds the counts before the stream; a
    token's is taken when the token first arrives.  Each micro-batch stores its counts by token
    and file, and adds them to the totals of earlier ones.  Only for tokens that cross
    the threshold in it, files are put in landing order, then by file number.
    """
    sink = EpochSink(stream.sparkSession, out_dir)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        # An invalid file has no list. A filter on validity, or one that Spark derives from explode, would be moved below
        # the parse and repeat it for every check.
        elements = validate_files(batch, dedupe=False, keep=("modified_at",)).select(
            "filename", "modified_at", "file_no", F.explode_outer("passwords").alias("password"))
        sink.write(epoch, "counts", elements.where(present("password"))
                   .groupBy("password", "modified_at", "file_no", "filename").agg(F.count(F.lit(1)).alias("n")))
        counts = sink.read("counts", [epoch]).drop("epoch")
        new = counts.groupBy("password").agg(F.sum("n").alias("added"))
        blocks = _blocks(epoch)
        if blocks:
            earlier = sink.read("totals", blocks).groupBy("password").agg(F.sum("n").alias("earlier"))
            new = new.join(earlier, "password", "left")
        else:
            new = new.withColumn("earlier", F.lit(None).cast("long"))
        first = F.when(F.col("earlier").isNull(), F.coalesce("initial", F.lit(0))).otherwise(0)
        new = stored_once(new.join(initial_counts, "password", "left").select(
            "password", (F.col("added") + first).alias("n"), (F.coalesce("earlier", F.lit(0)) + first).alias("before"),
            (F.coalesce("earlier", F.lit(0)) + first + F.col("added")).alias("after")), "token-totals")

        in_order = Window.partitionBy("password").orderBy("modified_at", "file_no", "filename")
        crossing = new.where((F.col("before") <= threshold) & (F.col("after") > threshold)).select("password", "before")
        reached = counts.join(crossing, "password").withColumn("reached", F.col("before") + F.sum("n").over(in_order))
        sink.write(epoch, "alerts", reached.where((F.col("reached") > threshold) & (F.col("reached") - F.col("n") <= threshold))
                   .select("password", F.col("filename").alias("crossing_file"), F.col("modified_at").alias("crossed_at")))

        totals = new.select("password", "n")
        merged = _blocks(epoch, down_to=epoch & (epoch + 1))
        if merged:
            totals = totals.unionByName(sink.read("totals", merged).select("password", "n")) \
                .groupBy("password").agg(F.sum("n").alias("n"))
        sink.write(epoch, "totals", totals)

    run_available_now(_distinct_files(stream).writeStream.foreachBatch(per_batch), checkpoint)
    alerts = sink.read("alerts")
    if alerts is None:
        return stream.sparkSession.createDataFrame([], "password string, crossing_file string, crossed_at timestamp")
    return alerts.select("password", "crossing_file", "crossed_at")


def country_arrivals_hourly(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """(window_start, country_clean, files): valid files per UTC landing hour and country.

    A streaming aggregation in update mode; its state is one count per
    (hour, country), and no row is dropped for arriving late.
    """
    sink = EpochSink(stream.sparkSession, out_dir)
    valid = _valid(_distinct_files(stream))
    counts = valid.groupBy(utc_hour_start("modified_at").alias("window_start"),
                           country_clean("country").alias("country_clean")).agg(
        F.count(F.lit(1)).alias("files"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        sink.write(epoch, "counts", batch)

    run_available_now(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    latest = sink.latest_per_key("counts", ["window_start", "country_clean"])
    if latest is None:
        return stream.sparkSession.createDataFrame([], "window_start timestamp, country_clean string, files bigint")
    return latest.select("window_start", "country_clean", "files")


def capture_daily_watermarked(stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "30 days") -> DataFrame:
    """(capture_date, devices): distinct devices of valid files per capture date, behind a ``delay`` watermark.

    The watermark follows the capture dates seen so far; a file whose capture
    date is older than the watermark is dropped, as its day is final.
    """
    sink = EpochSink(stream.sparkSession, out_dir)
    numbered = stream.where(file_number().isNotNull())
    valid = validate_files(numbered, dedupe=False).where(F.col("is_valid") & F.col("timestamp").isNotNull())
    timed = valid.select("id", F.col("timestamp").cast("timestamp").alias("captured"))
    counts = (timed.withWatermark("captured", delay)
              .dropDuplicates(["id", "captured"])
              .groupBy(F.window("captured", "1 day")).agg(F.count(F.lit(1)).alias("devices")))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        sink.write(epoch, "days", batch.select(F.to_date(F.col("window.start")).alias("capture_date"), "devices"))

    run_available_now(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    latest = sink.latest_per_key("days", ["capture_date"])
    if latest is None:
        return stream.sparkSession.createDataFrame([], "capture_date date, devices bigint")
    return latest.select("capture_date", "devices")


def _new_files(batch: DataFrame, store: Store) -> DataFrame:
    """Numbered files of a micro-batch that the ledger doesn't name, each once."""
    known = stored_once(batch.select("filename").join(store.table("processed_files").select("filename"), "filename", "left_semi"),
                        "known-files")
    return distinct_listing(batch.where(file_number().isNotNull()).join(known, "filename", "left_anti"))


def _commit_once(store: Store, batch: DataFrame, epoch: int, tables: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Write what ``tables`` makes of a micro-batch and commit it under the query's id, unless that has been done.

    A micro-batch that was stopped half-way writes a new attempt; only the committed one is read.
    """
    own = f"{query_id(batch)}-{epoch}-"
    if store.batches_of(own):
        return
    number, attempt = store.next_batch(), own + uuid.uuid4().hex
    for name, rows in tables(batch).items():
        store.write_increment(number, name, rows, attempt)
    ledger = store.attempt_rows("processed_files", number, attempt)
    seen, errors = ledger.agg(F.count("*"), F.count_if(~F.col("success"))).first()
    store.commit(number, attempt, seen, store.attempt_rows("records", number, attempt).count(), errors)


def _committed(store: Store, query: str, name: str, schema: str) -> DataFrame:
    """The rows that a query's micro-batches added to a table."""
    rows = store.increments(name, store.batches_of(query))
    if rows is None:
        return store.spark.createDataFrame([], schema)
    return rows.select(*store.spark.createDataFrame([], schema).columns)


def ingest_stream(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Load files continuously into ``store``; returns the records rows the stream inserted.

    No start number and no stop at a gap: every numbered file not yet in the
    ledger is processed once, also after a restart or with a new checkpoint.
    Among new files sharing an id the earliest landing wins, then the lower file number.
    """
    fields = ("device_ip_addr", "timestamp", "country", "keyboard")

    def load(batch: DataFrame) -> dict[str, DataFrame]:
        validated = validate_files(_new_files(batch, store), dedupe=False, keep=("modified_at",)).checkpoint(eager=True)
        valid = validated.where(F.col("is_valid"))
        winner = valid.groupBy("id").agg(
            F.min_by(F.struct(*fields, "filename"), F.struct("modified_at", "file_no")).alias("w"))
        fresh = winner.join(store.table("records").select("id"), "id", "left_anti")
        return {"records": fresh.select("id", *[F.col(f"w.{f}").alias(f) for f in fields], F.col("w.filename")),
                **{kind: child_rows(valid, kind, store.table(kind)) for kind in CHILD_KINDS},
                "processed_files": ledger_outcomes(validated)}

    query = run_available_now(
        stream.writeStream.foreachBatch(lambda batch, epoch: _commit_once(store, batch, epoch, load)), checkpoint)
    return _committed(store, query, "records", "id bigint, device_ip_addr string, timestamp date, country string, "
                                               "keyboard string, filename string")


def quarantine_stream(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """(filename, modified_at, size_bytes, error_msg) of the invalid files of a stream; each gets a ledger row.

    Takes numbered files that the ledger doesn't name, empty ones included,
    and leaves valid ones alone.  The ledger keeps a file from being set aside
    twice, in whatever order and batches the files arrive, and across restarts.
    """
    def set_aside(batch: DataFrame) -> dict[str, DataFrame]:
        validated = validate_files(_new_files(batch, store), dedupe=False, keep=("modified_at", "size_bytes"))
        bad = validated.where(~F.col("is_valid")).checkpoint(eager=True)
        return {"quarantined_files": bad.select("filename", "modified_at", "size_bytes", "error_msg"),
                "records": store.table("records").limit(0), "processed_files": ledger_outcomes(bad)}

    query = run_available_now(
        stream.writeStream.foreachBatch(lambda batch, epoch: _commit_once(store, batch, epoch, set_aside)), checkpoint)
    return _committed(store, query, "quarantined_files",
                      "filename string, modified_at timestamp, size_bytes bigint, error_msg string")
