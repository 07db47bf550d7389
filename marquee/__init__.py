"""marquee: Spark jobs for an online movie shop's event and catalog data.

The package turns raw shop inputs (six event topics, their framed Avro wire
messages, a multi-line catalog text export and the catalog JSON topic) into
typed tables and event-time metrics.  Every job is a plain DataFrame
function, so the same code serves batch backfills and Structured Streaming.

Layout:

* ``functions``  column expressions (event time, money, Avro frames, JSON)
* ``sources``    table readers, stream readers and idempotent sinks
* ``operators``  reusable DataFrame operators (windows, record numbering,
                 eager-aggregated sales pairs, deduplication, sketches)
* ``plans``      the end-to-end jobs, one function per report or table
* ``streaming``  streaming jobs and the micro-batch watermark replay
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
