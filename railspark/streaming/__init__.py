"""Structured Streaming versions of the feed loaders and status tables.

Feed rows arrive in any order and grouping; a file's rows may be split over
micro-batches, and an unparseable row can arrive after the good rows of its
file.  Every job therefore keeps the file path next to what it stores and
applies whole-file rejection when results are read, withdrawing rows of
files found malformed later.  Sinks are written per micro-batch into
partitions keyed by batch id with dynamic overwrite, so a batch replayed
after a restart replaces its own output instead of duplicating it.
"""
