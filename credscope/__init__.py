"""credscope: credential-exposure analytics on Spark.

The package loads per-device JSON captures of malware-infected machines into
columnar tables, cleans and aggregates them, and reports which countries,
services and vendor ecosystems are most exposed and how common shared
(already hashed) password tokens are.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
plans, prunes and pushes down each job as a whole.

Layout:

* ``functions``  column expressions (host and base-domain rules, cleaning,
  JSON validation, dates)
* ``sources``    reading the base tables and the drop folder of JSON files
* ``operators``  the relational work: cleaning, per-device facts, frequency
  views, reports, file and ledger logic, audits, sketches, graph components
* ``plans``      multi-step jobs that write: ingest, derived tables, purge,
  publishing
* ``streaming``  Structured Streaming jobs over the drop folder
* ``jobs``       one ``(spark, data_dir) -> DataFrame`` entry point per query
"""

__version__ = "0.1.0"
