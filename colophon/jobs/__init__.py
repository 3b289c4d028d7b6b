"""Batch job entry points. Each takes paths or table names, writes its output and is safe to rerun."""
