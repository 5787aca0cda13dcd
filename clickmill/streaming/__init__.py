"""Structured Streaming jobs that update the warehouse tables as files arrive.

Events can arrive weeks late and must still be counted, so no job drops rows behind a watermark. Job state is stored
in partitioned tables, and each batch rewrites only the affected partitions. Batches are idempotent, which together
with Spark's checkpoint gives exactly-once results across restarts.
"""
