"""DataFrame operators: blocked scans, event time, running aggregates,
windows, joins in time, timers, routing, layout and per-task lifecycle maps."""
