"""Structured Streaming jobs over the message bus.

Messages can arrive days late and more than once, and none may be dropped, which rules out watermarks. Each
micro-batch looks up the affected days and keys and appends only the changed rows. The appended data is compacted
every few batches.
"""
