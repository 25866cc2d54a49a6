"""Structured Streaming forms of the log, monitor, SLO and health jobs.

Every job takes a streaming DataFrame, an output location and a checkpoint
location, and returns the started ``StreamingQuery``. Triggers default to the
production cadence; pass ``{"availableNow": True}`` to drain what is there and
stop. All sinks are exactly-once: the file sink commits through its metadata
log, and ``foreachBatch`` sinks overwrite one folder per micro-batch id.
"""
