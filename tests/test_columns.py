"""Column rules on edge cases: host, base domains, dates, IPv4 blocks, rounding."""

from __future__ import annotations

import datetime as dt


from credscope.functions.columns import (
    base_domain, host, ipv4_block, norm, round_half_up_pct, strict_base_domain,
)
from credscope.functions.record_json import parse_capture_date

URL_CASES = [
    ("https://accounts.google.com/signin", "accounts.google.com", "google.com"),
    ("example.org/a", "example.org", "example.org"),
    ("HTTPS://Example.com/a", "https:", "https:"),
    (" https://example.com/", " https:", " https:"),
    ("android://abc@com.example.app/", "android:", "android:"),
    ("http://example.com:8080/a", "example.com:8080", "example.com:8080"),
    ("https://example.com?x=1", "example.com?x=1", "example.com?x=1"),
    ("https://u@example.com/", "u@example.com", "u@example.com"),
    ("http://192.0.2.10/", "192.0.2.10", "2.10"),
    ("/path", "", ""),
    ("accounts.a.co.test", "accounts.a.co.test", "co.test"),
]

DOMAIN_CASES = [
    (" WWW.Google.com ", "google.com", "google.com"),
    ("login.gov", "gov", "login.gov"),
    ("www.m.me", "m.me", "m.me"),
    ("shop.example.co.uk", "co.uk", "co.uk"),
    ("www.example.com.", "example.com.", "com."),
    ("a..b", "a..b", ".b"),
    ("localhost", "localhost", None),
    ("my_site.example.com", "example.com", None),
    ("www.", "", "www."),
    ("  ", "", None),
    ("a.example.com\n", "example.com\n", None),
]


def test_host_and_service_base(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "u string")
    got = df.select("u", host("u").alias("h"), base_domain(host("u")).alias("b")).collect()
    assert [(r.u, r.h, r.b) for r in got] == URL_CASES


def test_domain_base_rules(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DOMAIN_CASES], "d string")
    got = df.select("d", base_domain(norm("d")).alias("b"), strict_base_domain(norm("d")).alias("s")).collect()
    assert [(r.d, r.b, r.s) for r in got] == DOMAIN_CASES


def test_capture_dates(spark):
    cases = [("2020-03-01", dt.date(2020, 3, 1)), ("2019-1-1", dt.date(2019, 1, 1)), ("2020-02-30", None),
             ("03/01/2020", None), ("2020-03-01 10:00:00", None), ("20-03-01", None), ("0000-01-01", None),
             (" 2020-03-01", None), ("", None), (None, None), ("0001-01-01", dt.date(1, 1, 1)),
             ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2020-003-01", None)]
    df = spark.createDataFrame(cases, "s string, want date")
    got = df.select("s", "want", parse_capture_date("s").alias("d")).collect()
    assert [(r.s, r.d) for r in got] == [(r.s, r.want) for r in got]


def test_ipv4_block(spark):
    cases = [("192.0.2.1", "192.0.2"), ("010.0.2.1", "010.0.2"), ("256.1.1.1", None), ("1.2.3", None),
             (" 1.2.3.4", None), ("2001:db8::1", None), (None, None), ("1.2.3.4.5", None), ("0.0.0.0", "0.0.0"),
             ("1.2.3.255", "1.2.3"), ("1.2.3.2555", None)]
    df = spark.createDataFrame(cases, "ip string, want string")
    got = df.select("ip", "want", ipv4_block("ip").alias("b")).collect()
    assert [(r.ip, r.b) for r in got] == [(r.ip, r.want) for r in got]


def test_percent_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (1, 3), (2, 3), (0, 5), (5, 5), (1, 200)], "w long, t long")
    got = [r.p for r in df.select(round_half_up_pct("w", "t").alias("p")).collect()]
    assert got == [1.01, 12.5, 33.33, 66.67, 0.0, 100.0, 0.5]


def test_norm_trims_spaces_only(spark):
    df = spark.createDataFrame([(" A\t ",), ("\nB ",), ("  ",)], "s string")
    assert [r.n for r in df.select(norm("s").alias("n")).collect()] == ["a\t", "\nb", ""]
