"""Structured Streaming over queue tables: readers that resume from checkpoints and
sinks that store each micro-batch once, however often it is replayed."""
