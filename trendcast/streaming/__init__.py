"""Structured Streaming jobs.

Counts over the whole stream use Spark's streaming operators (aggregates and the
state store). Where a job rolls up bars or maintains a keyed table, it uses
``foreachBatch`` and writes
each micro-batch's effect so that replaying the batch after a failure
rewrites the same files: per-batch partitions overwritten by batch id, or
keyed upserts staged and then swapped in by dynamic partition overwrite.
"""
