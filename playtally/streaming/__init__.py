"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive days late and must not be dropped, so these jobs set no watermark. Per-player and
per-event state would grow without bound in a state store, so it is merged into keyed tables instead.
These are plain partitioned Parquet on shared storage and can be queried directly.
"""
