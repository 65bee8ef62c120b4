"""Structured Streaming jobs that update stored tables as files and feed messages arrive.

No job sets a watermark, so late messages are always processed and duplicates are detected
regardless of delay. Every job resumes from its checkpoint with exactly-once semantics, because
each micro-batch is committed to its tables under its own load number.
"""
