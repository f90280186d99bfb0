"""Structured Streaming jobs for landed feeds.

Each job reads a landing folder as a file stream and applies every
micro-batch with ``foreachBatch``. Output written for a batch goes to a
folder keyed by the batch id and is overwritten when Spark replays that batch
after a failure, so together with the checkpoint every input is applied
exactly once across stops and restarts.
"""
