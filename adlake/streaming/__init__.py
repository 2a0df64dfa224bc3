"""Structured Streaming versions of the incremental jobs.

Each job reads a landed table as a file stream, keeps its progress in a checkpoint folder (so a restart
resumes after the last committed micro-batch) and writes its result table idempotently, so that a
replayed micro-batch changes nothing.
"""
