"""How a new drop changes the exposure of services, from the rows it adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.operators.files import DEFAULT_START, validate_files
from credscope.operators.frequency import service_base_domains
from credscope.plans.ingest import pending_contents
from credscope.session import stored_once


def drop_exposure_change(record_files: DataFrame, services: DataFrame, ledger: DataFrame,
                         start: int = DEFAULT_START) -> DataFrame:
    """(base_domain, leaks_before, leaks_after, devices_before, devices_after) for each domain the drop adds rows to.

    Covers the files that a load would take now.  Only the stored rows of
    these domains are counted; a device that already had the domain adds leaks but no device.
    """
    valid = validate_files(pending_contents(record_files, ledger, start)).where("is_valid")
    exploded = valid.select(F.col("id").alias("record_id"), F.explode("services").alias("service_url"))
    added = stored_once(service_base_domains(exploded).groupBy("base_domain", "record_id")
                        .agg(F.count("*").alias("added")), "added-services")
    touched = stored_once(added.select("base_domain").distinct(), "touched-domains")
    stored = service_base_domains(services).join(touched, "base_domain", "left_semi")
    rows = stored.select("base_domain", "record_id", F.lit(1).cast("long").alias("before"), F.lit(0).cast("long").alias("added")) \
        .union(added.select("base_domain", "record_id", F.lit(0).cast("long"), "added"))
    devices = rows.groupBy("base_domain", "record_id").agg(F.sum("before").alias("before"), F.sum("added").alias("added"))
    known = F.col("record_id").isNotNull()
    return devices.groupBy("base_domain").agg(
        F.sum("before").alias("leaks_before"), F.sum(F.col("before") + F.col("added")).alias("leaks_after"),
        F.count_if(known & (F.col("before") > 0)).alias("devices_before"), F.count_if(known).alias("devices_after"))
