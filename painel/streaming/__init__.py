"""Structured Streaming versions of the loads and running aggregates.

Every job reads a file stream (a folder, or a glob, that new Parquet files arrive in) and keeps
its progress in a checkpoint folder, which must be on storage all executors share. Restarting a
job with the same checkpoint resumes where it stopped: appends go through Spark's file sink,
whose commit log makes them exactly-once, and running aggregates are rewritten whole from the
checkpointed state after every micro-batch, so replaying a batch writes the same result again.
"""
