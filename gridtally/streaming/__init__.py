"""Structured Streaming forms of the meter jobs.

The batch operators compute over whole tables; the streaming forms here run the same rules
incrementally over a landed-record stream (a file stream of Parquet, or any source with the
same columns, such as Kafka after a ``select``), with state in the streaming checkpoint so a
restarted query resumes where it stopped.
"""
