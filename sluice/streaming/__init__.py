"""Incremental jobs and streaming operators that checkpoint and resume."""
