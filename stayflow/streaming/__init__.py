"""Structured Streaming jobs over the change feeds and the access log.

Every job writes each micro-batch into its own ``batch_id=<n>`` folder of the
target table. A replayed batch (after a failure between the write and the
checkpoint commit) overwrites its own folder, so restarts neither lose nor
repeat rows. Repeated ids are dropped against streaming state kept in RocksDB
and checkpointed with the query; repeated access-log lines, which have no id,
are recognised against the line digests earlier batches wrote, restricted to
the months a batch touches.
"""
