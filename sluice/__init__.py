"""sluice: event-stream analytics on Spark DataFrames.

Sensor readings, text lines and Kafka-shaped records are parsed, routed,
windowed, joined and aggregated with plain ``DataFrame -> DataFrame``
functions.  The same functions serve bounded tables (exact, per-row
watermark semantics) and, where Spark allows, Structured Streaming.

Sub-packages:

* ``functions``  column expressions: strict parsing, tokenising, rendering.
* ``operators``  DataFrame operators: running aggregates, windows,
  watermarks, joins, timers, routing and data layout.
* ``sources``    readers for tables, text folders, line feeds and Kafka.
* ``sinks``      writers for text files, Kafka and JDBC.
* ``streaming``  incremental jobs that checkpoint and resume.
* ``plans``      the ready-made jobs, each a function of (spark, tables_dir).
"""

__version__ = "0.1.0"
