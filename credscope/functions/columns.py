"""Column rules of the project, as Spark built-in expressions.

All of them stay inside whole-stage code generation: no Python UDF is used.
``trim`` in Spark removes only U+0020 spaces, which is the cleaning rule here
(tabs, newlines and other white space are significant).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading labels removed once before a base domain is taken.
BASE_PREFIXES = ("www", "m", "login", "accounts")

_WELL_FORMED_DOMAIN_RE = r"\A[a-z0-9.-]+\z"
_IPV4_RE = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_start(c: Column, starts: list[str]) -> Column:
    """``c`` without the first of ``starts`` that it begins with."""
    return F.coalesce(*[F.when(c.startswith(s), F.substring(c, len(s) + 1, 1 << 30)) for s in starts], c)


def present(c) -> Column:
    """True when the raw value is neither NULL nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def norm(c) -> Column:
    """Trim U+0020 spaces at both ends, then lower-case."""
    return F.lower(F.trim(_col(c)))


def country_clean(c="country") -> Column:
    """Trimmed country with case kept; NULL or blank becomes ``UNKNOWN``."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit("UNKNOWN"))


def usable_country(c="country") -> Column:
    """The cohort rule on the raw value: not NULL, not '' and not 'UNKNOWN'."""
    c = _col(c)
    return c.isNotNull() & ~c.isin("", "UNKNOWN")


def host(url) -> Column:
    """Host of a service URL by the project's simple rule, not a URL parser.

    Remove one leading ``http://`` or ``https://`` (lower case only), keep the
    text before the first ``/``, then lower-case.  Ports, user info and a
    query with no slash before it stay in.
    """
    return F.lower(F.substring_index(_without_start(_col(url), ["http://", "https://"]), "/", 1))


def url_scheme(url) -> Column:
    """Lower-cased scheme of a URL (``https``, ``http``, ``android``, ...), or '' when none is written."""
    return F.lower(F.regexp_extract(_col(url), r"\A([A-Za-z][A-Za-z0-9+.-]*)://", 1))


def without_prefix(h) -> Column:
    """A host name without one leading ``www.``, ``m.``, ``login.`` or ``accounts.``."""
    return _without_start(_col(h), [f"{p}." for p in BASE_PREFIXES])


def last_two_labels(h) -> Column:
    """The last two dot-free labels of a name if neither is empty, else the whole name."""
    h = _col(h)
    last_two = F.substring_index(h, ".", -2)
    complete = last_two.contains(".") & ~last_two.startswith(".") & ~last_two.endswith(".")
    return F.when(complete, last_two).otherwise(h)


def base_domain(h) -> Column:
    """Base domain by prefix strip and last two labels; no public suffixes."""
    return last_two_labels(without_prefix(h))


def strict_base_domain(d) -> Column:
    """Base rule of the country case study, on an already normalised domain.

    The value must consist of ``a-z``, ``0-9``, ``.`` and ``-`` and hold a dot;
    the result is its last two dot-separated pieces, with no prefix removed.
    Values that fail the test give NULL.
    """
    d = _col(d)
    well_formed = d.rlike(_WELL_FORMED_DOMAIN_RE) & d.contains(".")
    return F.when(well_formed, F.substring_index(d, ".", -2))


def ipv4_block(c) -> Column:
    """The ``a.b.c`` /24 block of a dotted IPv4 address written exactly.

    Four groups of 1-3 ASCII digits, each at most 255, and nothing else;
    anything else (IPv6, padding, NULL) gives NULL.  Groups keep their text.
    """
    c = _col(c)
    groups = [F.regexp_extract(c, _IPV4_RE, i) for i in range(1, 5)]
    in_range = None
    for g in groups:
        ok = g.try_cast("int") <= F.lit(255)
        in_range = ok if in_range is None else (in_range & ok)
    return F.when(c.rlike(_IPV4_RE) & in_range,
                  F.concat_ws(".", groups[0], groups[1], groups[2]))


def email_provider(email_clean) -> Column:
    """Text after the last ``@`` of a cleaned address; NULL without ``@``."""
    e = _col(email_clean)
    return F.when(e.contains("@"), F.substring_index(e, "@", -1))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour_start(ts) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def round_half_up_pct(part, total) -> Column:
    """``100 * part / total`` rounded to two places, half away from zero.

    Computed exactly in integers as ``floor((20000 * part + total) / (2 * total)) / 100``
    (counts are never negative), so 201 of 20,000 gives 1.01, not the 1.0 that
    double arithmetic gives.
    """
    p, t = _col(part).cast("long"), _col(total).cast("long")
    num = (F.lit(20000) * p + t).cast("decimal(20,0)")
    den = (F.lit(2) * t).cast("decimal(20,0)")
    return (F.floor(num / den) / F.lit(100)).cast("double")
