"""wardflow: vital-sign monitoring analytics on Spark.

Bedside monitors publish one JSON reading per patient, vital and instant. wardflow decodes and
validates those broker records, averages each vital per patient in 5-minute event-time windows,
turns the window means into an early-warning score (0..15) and a risk level, raises threshold
alerts, and answers the patient, alert, dashboard and data-quality questions a monitoring team
asks. The same DataFrame operators run in batch jobs over stored history and in Structured
Streaming jobs over the live topics.

Layout:

- ``spec``: the vital, band, risk and alert constants, in one place.
- ``sources``: table readers with declared schemas, and broker / file stream sources.
- ``functions``: ``Column -> Column`` builders (message parsing, scoring, time helpers).
- ``operators``: ``DataFrame -> DataFrame`` building blocks and read queries.
- ``plans``: batch jobs that write tables (backfill, loads, merges, quality log).
- ``streaming``: streaming jobs with checkpointed, idempotent sinks.
"""

__all__ = ["spec"]
