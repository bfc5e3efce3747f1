"""Structured Streaming versions of the ingest and scoring jobs.

Sources are landing folders read with the file stream source; progress lives in
a checkpoint folder, so a restart resumes where the last committed micro-batch
ended.  Sinks written through ``foreachBatch`` store each micro-batch in its own
``batch_id`` partition with overwrite, so replaying a batch after a failure
rewrites the same rows instead of adding them again.
"""
