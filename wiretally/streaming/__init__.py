"""Structured Streaming jobs that incrementally update a store's tables.

Captures can arrive days late and must still be counted, so no watermark could ever close a window
and Spark's state store would have to hold the full history on the executors. These jobs persist
their state in the store's tables instead: cold state adds no overhead, and each micro-batch is a
single commit.
"""
