"""Structured Streaming versions of the feed pipelines.

Each stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  Sinks are idempotent: keyed merges into versioned tables
(replaying a micro-batch changes nothing) or Spark's exactly-once file sink.
"""
