"""Streaming jobs that incrementally update output tables with exactly-once semantics.

The jobs set no watermark, because late events must always be counted. State is therefore kept on
disk in RocksDB and holds little more than the event IDs.
"""
