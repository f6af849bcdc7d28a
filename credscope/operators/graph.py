"""Connected components of devices linked through shared identifiers.

Devices that share an identifier are linked to the smallest device holding it,
so a common identifier costs one link for each holder and no device pairs are
ever emitted.  The links are then contracted by alternating two steps: every
node passes its larger neighbours on to the smallest one, then its smaller
neighbours.  Both keep components as they are and shorten paths quickly, until
every node is linked to the smallest of its component and nothing changes.
Each round is checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor's work restart from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.columns import norm, present
from credscope.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``links`` (a, b); the id is the smallest node of the component.

    Links may repeat, run either way or join a node to itself.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    down = links.where("a <> b")
    before = None
    while (state := down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = smaller.union(least).distinct().checkpoint()
    return nodes.join(down.withColumnRenamed("a", "node"), "node", "left") \
        .select("node", F.coalesce("b", "node").alias("component_id"))


def components(memberships: DataFrame) -> DataFrame:
    """(node, component_id, component_size) for nodes linked to at least one other node.

    ``memberships`` has columns (node bigint, group string); nodes sharing a
    group are linked.
    """
    first = memberships.groupBy("group").agg(F.min("node").alias("b"))
    labels = connected_components(memberships.join(first, "group").select(F.col("node").alias("a"), "b")).checkpoint()
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("component_size")).where("component_size > 1")
    return labels.join(sizes, "component_id").select("node", "component_id", "component_size")


def _linking(memberships: DataFrame, records: DataFrame, max_devices: int) -> DataFrame:
    """Memberships of known devices in groups held by 2 to ``max_devices`` distinct devices."""
    known = memberships.join(records.select(F.col("id").alias("node")), "node", "left_semi")
    sizes = known.groupBy("group").agg(F.count_distinct("node").alias("n"))
    linking = sizes.where((F.col("n") >= F.lit(2)) & (F.col("n") <= F.lit(max_devices))).select("group")
    return known.join(linking, "group", "left_semi")


def identity_components(records: DataFrame, usernames: DataFrame, email_addresses: DataFrame,
                        max_devices: int = 50) -> DataFrame:
    """(record_id, component_id, component_size): devices linked by a shared email or username.

    Emails count only when non-empty and holding '@'; usernames when
    non-empty; an email and a username equal as text stay different groups.
    Identifiers on more than ``max_devices`` devices are too generic to link.
    """
    emails = email_addresses.where(present("email")).select(
        F.col("record_id").alias("node"), norm("email").alias("v")).where(
        (F.col("v") != F.lit("")) & F.col("v").contains("@")).select("node", F.concat(F.lit("e:"), "v").alias("group"))
    users = usernames.where(present("username")).select(
        F.col("record_id").alias("node"), norm("username").alias("v")).where(
        F.col("v") != F.lit("")).select("node", F.concat(F.lit("u:"), "v").alias("group"))
    memberships = emails.unionByName(users).where(F.col("node").isNotNull())
    return components(_linking(memberships, records, max_devices)).withColumnRenamed("node", "record_id")


def password_reuse_components(records: DataFrame, passwords: DataFrame, max_devices: int = 50) -> DataFrame:
    """(record_id, component_id, component_size): devices linked by sharing a rare exact token."""
    memberships = passwords.where(present("password") & F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("node"), F.col("password").alias("group"))
    return components(_linking(memberships, records, max_devices)).withColumnRenamed("node", "record_id")
