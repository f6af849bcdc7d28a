"""Spark schemas of the stored tables and of one device capture file."""

from pyspark.sql import types as T

CHILD_KINDS = ("passwords", "domain_names", "services", "usernames", "email_addresses")
"""The five list fields of a capture, each stored as its own child table."""

CHILD_VALUE_COLUMN = {
    "passwords": "password",
    "domain_names": "domain",
    "services": "service_url",
    "usernames": "username",
    "email_addresses": "email",
}
"""Value column of each child table."""

BASE_TABLES = ("records",) + CHILD_KINDS + ("processed_files",)
"""The seven base tables of a store."""

RECORDS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("device_ip_addr", T.StringType()),
    T.StructField("timestamp", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("keyboard", T.StringType()),
])


def child_schema(kind: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("record_id", T.LongType()),
        T.StructField(CHILD_VALUE_COLUMN[kind], T.StringType()),
    ])


PROCESSED_FILES = T.StructType([
    T.StructField("filename", T.StringType(), False),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("success", T.BooleanType(), False),
    T.StructField("error_msg", T.StringType()),
])

RECORD_FILES = T.StructType([
    T.StructField("filename", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])


COUNTRY_CODES = T.StructType([
    T.StructField("alpha_2", T.StringType(), False),
    T.StructField("country_name", T.StringType(), False),
])

ECOSYSTEM_DOMAINS = T.StructType([
    T.StructField("base_domain", T.StringType(), False),
    T.StructField("ecosystem", T.StringType(), False),
])

_FIXED = {
    "records": RECORDS,
    "processed_files": PROCESSED_FILES,
    "record_files": RECORD_FILES,
    "country_codes": COUNTRY_CODES,
    "ecosystem_domains": ECOSYSTEM_DOMAINS,
}


def table_schema(name: str) -> T.StructType:
    if name in _FIXED:
        return _FIXED[name]
    if name in CHILD_KINDS:
        return child_schema(name)
    raise KeyError(name)


def known_table(name: str) -> bool:
    return name in _FIXED or name in CHILD_KINDS
