"""Ready-made jobs, each ``job(spark, tables_dir) -> DataFrame``.

``lateness`` (event time, watermarks, late data), ``running`` (running
aggregates, count windows), ``wordcount``, ``windows`` (time and session
windows), ``transforms`` (row jobs, routing, merges), ``layout``, ``joins``,
``timers``, ``kafka`` and ``delivery`` (ingest, files, JDBC).  Modules also
hold, as ``*_SQL`` constants, DuckDB statements of the results that the tests
compare the jobs with.
"""
