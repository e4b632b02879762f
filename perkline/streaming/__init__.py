"""Structured Streaming jobs over the activity log and the HR change feed.

Sources are file streams; results go to exactly-once file sinks or, for
keyed results, to versioned tables written by ``foreachBatch`` (one version
per micro-batch, so a replayed batch rewrites its own version and applies
nothing twice).  Every query checkpoints its progress and state.
"""
