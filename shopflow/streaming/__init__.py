"""Structured Streaming jobs over export deliveries.

Every job reads its source with `readStream`, processes micro-batches with `foreachBatch`
and keeps its state in stored tables. Each batch writes only its own `_batch` partitions
(replacing them when a batch is re-run after a failure), and the stream checkpoint records
which inputs were processed, so a restart neither loses nor repeats rows. With
`trigger(availableNow=True)` the jobs process everything delivered so far and stop.
"""
