"""Reading a real drop folder, creating a store, and splitting validated files."""

from __future__ import annotations

import os

from credscope.operators.files import pending_files, validate_files
from credscope.plans.maintenance import init_tables, table_health
from credscope.plans.ingest import ingest_drop
from credscope.plans.store import Store


def _write(folder, name, body: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(body)


def test_init_tables_creates_only_missing_tables(spark, scratch):
    root = os.path.join(scratch, "store")
    assert init_tables(spark, root) == ["records", "passwords", "domain_names", "services", "usernames",
                                        "email_addresses", "processed_files"]
    health = {r.table_name: (r.present, r.row_count) for r in table_health(spark, root).collect()}
    assert health == {n: (True, 0) for n in health} and len(health) == 7
    assert init_tables(spark, root) == []


def test_command_line_lists_and_runs(spark, capsys):
    from credscope.__main__ import available, main
    from tests.conftest import data_dir
    assert "top_service_domains" in available() and "ingest_record_files" in available()
    main(["--list"])
    assert "vw_password_frequency" in capsys.readouterr().out
    main(["top_weak_passwords", data_dir("sf0.01"), "--rows", "5"])
    assert "occurrences" in capsys.readouterr().out


def test_paths_without_a_scheme_use_the_default_file_system(spark, scratch):
    """The default file system is a view in which the folder /shared exists, while the local disk has none."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.cluster.link./shared", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert len(init_tables(spark, "/shared/base")) == 7
        assert init_tables(spark, "/shared/base") == []
        assert all(r.present for r in table_health(spark, "/shared/base").collect())
        # A made-up capture file for the test.
        files = spark.sql("""SELECT '0000001.json' AS filename, current_timestamp() AS modified_at, 8L AS size_bytes,
                                    CAST('{"id":1}' AS BINARY) AS content""")
        ingest_drop(Store(spark, "/shared/work", "/shared/base"), files, start=1)
        again = Store(spark, "/shared/work", "/shared/base")
        assert again.committed_batches() == [0]
        assert [r.id for r in again.table("records").collect()] == [1]
    finally:
        conf.set("fs.defaultFS", before)
