"""Structured Streaming jobs that keep stored tables current as rows arrive.

Each job reads a table folder as a file stream, keeps its running state in
Spark's state store (so a restart resumes from the checkpoint without double
counting) and writes every micro-batch's changed keys to a change log keyed
by batch id. Rewriting a batch after a failure overwrites the same folder,
so the log stays exactly-once; the current table resolves each key to its
row from the latest batch.
"""
