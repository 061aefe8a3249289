"""Incremental jobs over the call log and investor signups with Structured Streaming.

Every stream writes through ``foreachBatch`` into one folder per epoch,
replaced whole when an epoch is replayed after a failure, and records its
progress in a checkpoint folder.  A stopped job restarts from the
checkpoint without losing or repeating rows.
"""
