"""Structured Streaming jobs over the drop folder.

Each job reads drop-listing rows (filename, modified_at, size_bytes,
content) as a stream, oldest file first, and runs with
``trigger(availableNow=True)`` or any other trigger.  Micro-batch outputs
are written under ``epoch=<n>/attempt=<a>`` folders; a replayed epoch adds a
new attempt and readers take one completed attempt per epoch, so results are
exactly-once across restarts from the query checkpoint.
"""
