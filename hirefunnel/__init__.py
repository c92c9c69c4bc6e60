"""hirefunnel: hourly recruiting-funnel analytics for job-advertising event logs on Spark.

The library turns a raw tracking log of clicks, conversions and application
screenings into an hourly fact table per job, publisher, campaign and group,
keeps that table current through idempotent incremental loads or Structured
Streaming, repairs event times from version-1 UUIDs, and answers the reporting
questions a recruiting team asks of the log.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans, prunes and pushes down the whole chain.
I/O lives in :mod:`hirefunnel.sources`; runnable jobs over a folder of tables
live in :mod:`hirefunnel.jobs`.
"""

__version__ = "0.1.0"
