"""Continuous and incremental loads of the website event log.

* ``events_load``  - stream the log into the clean events table, dropping
  re-delivered copies across batches and restarts and quarantining bad payloads.
* ``daily_report`` - keep the daily session report current over the log read
  as a stream, merging each micro-batch like the incremental refresh.
* ``incremental``  - refresh the daily session report from newly arrived files,
  recomputing only the dates they touch.

* ``versions``     - immutable table versions with an append-only commit log.

All three keep their progress in a checkpoint or state folder under the
cluster's shared folder, so a stopped run resumes without losing or repeating
rows, and none overwrites or deletes what is already there.
"""
