"""The drop folder: numbered files, the contiguous run, validation and monitoring.

A numbered file is named as its number zero-padded to at least seven digits
plus ``.json`` (case-sensitive).  The drop listing may hold a file twice
(identical rows); every operator here counts a name once.  Operators that
need only names and times never read ``content``, so the column is pruned
from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credscope.functions.columns import utc_date
from credscope.functions.record_json import SCALAR_FIELDS, parse_captures
from credscope.schemas import CHILD_KINDS
from credscope.session import stored_once

DEFAULT_START = 414700
_NUMBERED_NAME = r"\A[0-9]{7,}\.json\z"

VALIDATED_COLUMNS = ("filename", "file_no", "is_valid", "id", *SCALAR_FIELDS, *CHILD_KINDS, "error_msg")


def file_number(filename="filename"):
    """The number of a numbered file name, else NULL."""
    name = F.col(filename) if isinstance(filename, str) else filename
    n = F.regexp_extract(name, r"\A([0-9]+)\.json\z", 1).try_cast("long")
    return F.when(name.rlike(_NUMBERED_NAME) & (F.format_string("%07d.json", n) == name), n)


def numbered_listing(record_files: DataFrame) -> DataFrame:
    """(filename, file_no, modified_at, size_bytes): distinct numbered files, without content."""
    listed = record_files.select("filename", "modified_at", "size_bytes", file_number().alias("file_no"))
    return listed.where(F.col("file_no").isNotNull()).dropDuplicates(["filename"])


def contiguous_run(numbered: DataFrame, start: int = DEFAULT_START) -> DataFrame:
    """Numbered files from ``start`` up to, not including, the first missing number.

    The first gap is the smallest candidate (``start`` or a present number
    plus one) that is not itself present: one anti join and a global
    minimum, applied as a scalar subquery, so no file list reaches the
    driver and no cross join is planned.
    """
    present_nos = numbered.select("file_no").where(F.col("file_no") >= F.lit(start))
    candidates = present_nos.select((F.col("file_no") + F.lit(1)).alias("file_no")).unionByName(
        numbered.sparkSession.range(start, start + 1).select(F.col("id").alias("file_no")))
    gap = candidates.join(present_nos, "file_no", "left_anti").agg(F.min("file_no").alias("gap"))
    return numbered.where((F.col("file_no") >= F.lit(start)) & (F.col("file_no") < gap.scalar()))


def pending_files(record_files: DataFrame, ledger: DataFrame, start: int = DEFAULT_START) -> DataFrame:
    """(filename, file_no): files of the contiguous run that the ledger never named."""
    run = contiguous_run(numbered_listing(record_files), start)
    return run.join(ledger.select("filename"), "filename", "left_anti").select("filename", "file_no")


def distinct_listing(rows: DataFrame) -> DataFrame:
    """Rows of a listing with each file name once; copies of a name are identical rows.

    Only names are read to find the repeated ones, and this check runs first:
    when no name repeats (a real folder never lists a path twice) the rows
    are returned as they are and file contents are scanned once.  Otherwise
    rows of unrepeated names pass through without moving, and rows of
    repeated names are found by a join with the stored set of repeated names
    (broadcast when small) and deduplicated by a hash distinct.
    """
    repeated = stored_once(rows.select("filename").groupBy("filename").agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > F.lit(1)).select("filename", F.lit(True).alias("_repeated")), "repeated-names")
    if repeated.limit(1).count() == 0:
        return rows
    flagged = rows.join(repeated, "filename", "left")
    once = flagged.where(F.col("_repeated").isNull()).drop("_repeated")
    deduped = flagged.where(F.col("_repeated")).drop("_repeated").distinct()
    return once.unionByName(deduped)


def validate_files(files: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each numbered file into typed device fields, or an error; one row per file name.

    ``files`` has record_files columns.  Parsing is map-only.  Repeated
    listings are identical rows, removed first by ``distinct_listing``
    without shuffling the rows of unrepeated names.  Streams
    pass ``dedupe=False`` (they remove repeats with bounded state) and may
    ``keep`` listing columns such as ``modified_at``.
    """
    numbered = files.select("filename", file_number().alias("file_no"), "content", *keep).where(
        F.col("file_no").isNotNull())
    if dedupe:
        numbered = distinct_listing(numbered)
    parsed = parse_captures(numbered)
    return parsed.select("filename", "file_no", F.col("error_msg").isNull().alias("is_valid"),
                         "id", *SCALAR_FIELDS, *CHILD_KINDS, "error_msg", *keep)


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): validated files that load, and those quarantined with their reason.

    A rejected file adds no data rows anywhere; only its ledger row records it.
    """
    good = validated.where(F.col("is_valid"))
    rejected = validated.where(~F.col("is_valid")).select("filename", "file_no", "error_msg")
    return good, rejected


def late_files(record_files: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """(filename, file_no, next_file, hours_late): files landing over a day after the next number.

    The next present number is found without a global ordering: files are
    bucketed by ``file_no >> bucket_bits``; ``lead`` runs within each bucket,
    and the last file of a bucket takes the first file of the next non-empty
    bucket from a table holding one row per bucket.
    """
    listing = numbered_listing(record_files).select(
        "filename", "file_no", "modified_at", F.shiftright("file_no", bucket_bits).alias("bucket"))
    w = Window.partitionBy("bucket").orderBy("file_no")
    within = listing.select(
        "filename", "file_no", "modified_at", "bucket",
        F.lead("filename").over(w).alias("next_file"),
        F.lead("modified_at").over(w).alias("next_modified_at"))
    heads = listing.groupBy("bucket").agg(
        F.min_by(F.struct("filename", "modified_at"), "file_no").alias("head"))
    following = heads.select(
        "bucket", F.lead("head").over(Window.orderBy("bucket")).alias("next_head"))
    linked = within.join(following, "bucket", "left").select(
        "filename", "file_no", "modified_at",
        F.coalesce("next_file", F.col("next_head.filename")).alias("next_file"),
        F.coalesce("next_modified_at", F.col("next_head.modified_at")).alias("next_modified_at"))
    secs = F.unix_micros("modified_at") - F.unix_micros("next_modified_at")
    late = linked.where(F.col("next_file").isNotNull() & (secs > F.lit(24 * 3600 * 1_000_000)))
    return late.select("filename", "file_no", "next_file", (secs / F.lit(3_600_000_000.0)).alias("hours_late"))


def file_number_gaps(record_files: DataFrame, ledger: DataFrame, start: int = DEFAULT_START) -> DataFrame:
    """(first_missing, last_missing, files_behind, waiting_files) for each gap in the file numbers from ``start``.

    A gap ends a load, so the files behind it, up to the next gap, wait
    unseen; ``waiting_files`` are those the ledger doesn't name.  Files are dealt
    into ranges of numbers.  Each range is numbered apart; what links them is a table of one
    row per range.  A file's number less its place is the same within an unbroken run.
    """
    listed = numbered_listing(record_files).where(F.col("file_no") >= start).select("filename", "file_no") \
        .join(ledger.select("filename", F.lit(1).alias("named")), "filename", "left")
    dealt = stored_once(listed.repartitionByRange("file_no").select("file_no", "named", F.spark_partition_id().alias("part")),
                        "numbered-files")
    in_order, parts = Window.partitionBy("part").orderBy("file_no"), Window.orderBy("part")
    ranges = dealt.groupBy("part").agg(F.count("*").alias("files"), F.max("file_no").alias("last")).select(
        "part", (F.sum("files").over(parts) - F.col("files")).alias("files_before"), F.lag("last").over(parts).alias("last_before"))
    placed = dealt.withColumn("place", F.row_number().over(in_order)).withColumn("before", F.lag("file_no").over(in_order)) \
        .join(ranges, "part").select("file_no", "named", F.coalesce("before", "last_before").alias("before"),
                                     (F.col("file_no") - F.col("place") - F.col("files_before")).alias("run"))
    runs = placed.groupBy("run").agg(F.min("file_no").alias("first"), F.min_by("before", "file_no").alias("before"),
                                     F.count("*").alias("files_behind"), F.count_if(F.col("named").isNull()).alias("waiting_files"))
    first_missing = F.coalesce(F.col("before") + 1, F.lit(start))
    return runs.select(first_missing.cast("long").alias("first_missing"), (F.col("first") - 1).alias("last_missing"),
                       "files_behind", "waiting_files").where("first_missing <= last_missing")


def file_arrival_daily(record_files: DataFrame) -> DataFrame:
    """(arrival_date, files, numbered_files, bytes, invalid_files) per UTC landing day."""
    validity = validate_files(record_files).select("filename", "is_valid")
    names = record_files.select("filename", "modified_at", "size_bytes").dropDuplicates(["filename"])
    joined = names.join(validity, "filename", "left")
    return joined.groupBy(utc_date("modified_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count("is_valid").alias("numbered_files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(~F.col("is_valid")).alias("invalid_files"))


def failed_files_in_drop(record_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """(filename, processed_at, valid_now): ledger failures that are numbered files of the drop."""
    failed = ledger.where(F.col("success") == F.lit(False)).select("filename", "processed_at")
    drop = record_files.join(stored_once(failed.select("filename"), "failed-names"), "filename", "left_semi")
    validity = validate_files(drop).select("filename", F.col("is_valid").alias("valid_now"))
    return failed.join(validity, "filename")


def duplicate_device_ids(record_files: DataFrame, records: DataFrame) -> DataFrame:
    """(id, files, already_stored, first_file) for ids in 2+ valid files or already stored.

    A partial aggregate per id (count and lowest file number, all numeric, so
    a hash aggregate) before the shuffle keeps an id repeated across very
    many files cheap; a numbered file's name is its number zero-padded to
    seven digits plus ``.json``, so the first file's name follows from it.
    """
    valid = validate_files(record_files).where(F.col("is_valid"))
    per_id = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("files"), F.min("file_no").alias("first_no")).select(
        "id", "files", F.format_string("%07d.json", F.col("first_no")).alias("first_file"))
    stored = records.select("id", F.lit(True).alias("already_stored"))
    joined = per_id.join(stored, "id", "left").select(
        "id", "files", F.coalesce(F.col("already_stored"), F.lit(False)).alias("already_stored"), "first_file")
    return joined.where((F.col("files") >= F.lit(2)) | F.col("already_stored"))


# The same results stated as DuckDB SQL over the given tables; tests compare the two.

_NUMBERED_SQL = """
SELECT DISTINCT filename, CAST(regexp_extract(filename, '^([0-9]+)\\.json$', 1) AS BIGINT) AS file_no
FROM record_files
WHERE regexp_full_match(filename, '[0-9]{7,}\\.json')
  AND lpad(CAST(CAST(regexp_extract(filename, '^([0-9]+)\\.json$', 1) AS BIGINT) AS VARCHAR), 7, '0') || '.json' = filename
"""

PENDING_FILES_SQL = f"""
WITH n AS ({_NUMBERED_SQL}),
g AS (SELECT min(c) AS gap FROM (SELECT 414700 AS c UNION ALL SELECT file_no + 1 FROM n WHERE file_no >= 414700) x
      WHERE c NOT IN (SELECT file_no FROM n))
SELECT filename, file_no FROM n, g
WHERE file_no >= 414700 AND file_no < g.gap AND filename NOT IN (SELECT filename FROM processed_files)
"""

LATE_FILES_SQL = f"""
WITH n AS (SELECT DISTINCT r.filename, x.file_no, r.modified_at FROM ({_NUMBERED_SQL}) x JOIN record_files r USING (filename)),
l AS (SELECT filename, file_no, modified_at, lead(filename) OVER (ORDER BY file_no) AS next_file,
             lead(modified_at) OVER (ORDER BY file_no) AS next_at FROM n)
SELECT filename, file_no, next_file, (epoch_us(modified_at) - epoch_us(next_at)) / 3600000000.0 AS hours_late
FROM l WHERE next_file IS NOT NULL AND epoch_us(modified_at) - epoch_us(next_at) > 86400000000
"""

FILE_NUMBER_GAPS_SQL = f"""
WITH n AS (SELECT file_no, filename NOT IN (SELECT filename FROM processed_files) AS waits,
                  lag(file_no, 1, 414699) OVER (ORDER BY file_no) AS before
           FROM ({_NUMBERED_SQL}) x WHERE file_no >= 414700),
r AS (SELECT *, sum(CASE WHEN file_no > before + 1 THEN 1 ELSE 0 END) OVER (ORDER BY file_no) AS run FROM n)
SELECT min(before) + 1 AS first_missing, min(file_no) - 1 AS last_missing, count(*) AS files_behind,
       count(*) FILTER (WHERE waits) AS waiting_files
FROM r WHERE run > 0 GROUP BY run
"""
