"""Structured Streaming jobs.

Each job owns its tables. Its `writer(stream)` returns a `DataStreamWriter`, on which the caller
sets a checkpoint location and a trigger, and its `read()` returns the output so far. Batch ids are
stored with the rows, so the tables and the checkpoint must always be reset together.
"""
