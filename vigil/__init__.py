"""vigil: log analytics and service-reliability jobs on Apache Spark.

The package turns shipped log lines, API request events, fleet telemetry,
host facts and core-banking tables into the tables an on-call team reads:
structured daily log indices, error and SLO monitors, incident analyses,
host-health events and compliance reports.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own expressions so Catalyst can prune, push down and plan the work.
Whole jobs (write, upsert, stream) live in ``vigil.plans`` and
``vigil.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
