"""Structured Streaming jobs over line feeds and landed files.

Every job writes through ``foreachBatch`` into a folder per micro-batch id
(overwritten when Spark replays a batch after a failure), keeps its progress
and state in a checkpoint folder, and so survives a stop and restart without
losing or doubling a batch.  Readers merge the per-batch folders into the
final result.
"""
