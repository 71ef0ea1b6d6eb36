"""Custom per-key processing with state and timers that gives identical results in batch and streaming modes.

Subclass `process.KeyedProcess`, and run it with `on_tables.process_table` or `on_streams.process_stream`.
"""
