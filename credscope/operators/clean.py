"""Cleaning: usable child values.

Each filter tests the raw value before trimming, so a value of only spaces
passes and becomes ''.  Nothing is deduplicated: repeated values are evidence.
All three are narrow (map-only) transformations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from credscope.functions.columns import norm, present


def domain_names_clean(domain_names: DataFrame) -> DataFrame:
    """(id, record_id, domain_clean): present domains, trimmed and lower-cased."""
    return domain_names.where(present("domain")).select("id", "record_id", norm("domain").alias("domain_clean"))


def email_addresses_clean(email_addresses: DataFrame) -> DataFrame:
    """(id, record_id, email_clean): present emails, trimmed and lower-cased, no format check."""
    return email_addresses.where(present("email")).select("id", "record_id", norm("email").alias("email_clean"))


def passwords_clean(passwords: DataFrame) -> DataFrame:
    """(id, record_id, password): present tokens, unchanged (tokens are opaque)."""
    return passwords.where(present("password")).select("id", "record_id", "password")


DOMAIN_NAMES_CLEAN_SQL = """
SELECT id, record_id, lower(trim(domain, ' ')) AS domain_clean
FROM domain_names WHERE domain IS NOT NULL AND domain <> ''
"""

EMAIL_ADDRESSES_CLEAN_SQL = """
SELECT id, record_id, lower(trim(email, ' ')) AS email_clean
FROM email_addresses WHERE email IS NOT NULL AND email <> ''
"""

PASSWORDS_CLEAN_SQL = """
SELECT id, record_id, password FROM passwords WHERE password IS NOT NULL AND password <> ''
"""
