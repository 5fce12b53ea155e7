"""Structured Streaming jobs that incrementally update stored tables.

Each job has two entry points. ``start_<name>`` takes streaming DataFrames and a store and returns
the running query. ``stream_<name>`` takes a source location, processes the data that has arrived
since its last run, and returns the stored table.

Transactions can arrive months late and must not be dropped, so no job sets a watermark.
"""
