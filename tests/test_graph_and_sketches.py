"""Components against union-find, sketches against exact answers, profiles' shape."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from credscope.operators import graph, sketches
from credscope.operators.facts import record_aggregates
from credscope.sources.tables import read_table
from tests.conftest import data_dir


def union_find_components(memberships, record_ids, max_devices):
    by_group = defaultdict(set)
    for node, group in memberships:
        if node in record_ids:
            by_group[group].add(node)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nodes in by_group.values():
        if 2 <= len(nodes) <= max_devices:
            nodes = sorted(nodes)
            for n in nodes[1:]:
                a, b = find(nodes[0]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_password_reuse_components(spark, folder):
    d = data_dir(folder)
    records, passwords = read_table(spark, d, "records"), read_table(spark, d, "passwords")
    got = {r.record_id: (r.component_id, r.component_size)
           for r in graph.password_reuse_components(records, passwords, max_devices=50).collect()}
    ids = {r.id for r in records.select("id").collect()}
    mem = [(r.record_id, r.password) for r in passwords.collect()
           if r.record_id is not None and r.password not in (None, "")]
    assert got == union_find_components(mem, ids, 50)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_components(spark, folder):
    d = data_dir(folder)
    records = read_table(spark, d, "records")
    users, emails = read_table(spark, d, "usernames"), read_table(spark, d, "email_addresses")
    got = {r.record_id: (r.component_id, r.component_size)
           for r in graph.identity_components(records, users, emails, max_devices=50).collect()}
    ids = {r.id for r in records.select("id").collect()}
    mem = []
    for r in emails.collect():
        if r.record_id is not None and r.email not in (None, ""):
            e = r.email.strip(" ").lower()
            if e and "@" in e:
                mem.append((r.record_id, "e:" + e))
    for r in users.collect():
        if r.record_id is not None and r.username not in (None, ""):
            u = r.username.strip(" ").lower()
            if u:
                mem.append((r.record_id, "u:" + u))
    assert got == union_find_components(mem, ids, 50)


def test_approx_distinct_and_heavy_hitters(spark):
    d = data_dir("sf0.01")
    passwords = read_table(spark, d, "passwords")
    tokens = [r.password for r in passwords.collect() if r.password not in (None, "")]
    exact = Counter(tokens)
    row = sketches.approx_distinct_passwords(passwords).first()
    assert row.password_rows == len(tokens)
    assert abs(row.approx_distinct - len(exact)) <= 0.02 * len(exact)
    top = {r.password: r.est_occurrences for r in sketches.approx_top_passwords(passwords).collect()}
    n = len(tokens)
    for tok, c in exact.items():
        if c >= 0.002 * n:
            assert tok in top and abs(top[tok] - c) <= 0.01 * c
        if c < 0.001 * n:
            assert tok not in top


@pytest.mark.parametrize("order", ["up_then_down", "shuffled"])
def test_long_chain_is_one_component(spark, order):
    n = 400
    nodes = [2 * i for i in range(n // 2)] + [2 * (n - i) - 1 for i in range(n // 2, n)]
    if order == "shuffled":
        nodes.sort(key=lambda i: i * 7919 % 401)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (1000, 1000)], "a long, b long")
    got = {r.node: r.component_id for r in graph.connected_components(links).collect()}
    assert got == dict.fromkeys(nodes, 0) | {1000: 1000}


def test_few_devices_of_a_domain_are_counted_exactly(spark):
    """Made-up services: domain n is used by n devices, each named twice."""
    rows = [(d, f"https://site{n}.test/") for n in range(1, 60) for d in range(n)] * 2
    services = spark.createDataFrame(rows, "record_id long, service_url string")
    got = {r.base_domain: (r.leak_count, round(r.approx_records))
           for r in sketches.approx_distinct_devices_per_service_domain(services).collect()}
    assert got == {f"site{n}.test": (2 * n, n) for n in range(1, 60)}
