"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs use no watermarks, so late matches are never dropped. State is stored in the tables,
where it can be queried, and restarting from a checkpoint neither loses nor duplicates a
micro-batch.
"""
