"""Multi-step jobs that write: ingest, derived tables, purge and publishing."""
