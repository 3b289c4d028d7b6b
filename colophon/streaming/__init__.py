"""Structured Streaming jobs.

Each job takes a streaming DataFrame, a table and a checkpoint directory, and returns a writer on which the
caller sets a trigger and calls ``start``. Results do not depend on arrival order or batch boundaries,
and restarting from the same checkpoint neither loses nor duplicates rows. Use each table with only one checkpoint.
"""
