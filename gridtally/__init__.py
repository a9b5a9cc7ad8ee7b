"""gridtally: building and energy-meter telemetry jobs on Apache Spark.

The package turns landed meter topics, device-broker messages and replay files into typed
readings, consumption deltas, window aggregates, tenant-tagged sessions, cross-meter snapshots
and routed deliveries.  Every job is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the same code serves batch backfills and,
where it applies, Structured Streaming.

Layout:
    sources    reading landed tables and decoding their JSON envelopes
    functions  column expressions (epochs, calendars, topic filters, JSON type checks)
    operators  the data work: scans, deltas, windows, joins, snapshots, routing, catalog
    plans      whole jobs over a folder of landed tables, one function per job
    streaming  the streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
