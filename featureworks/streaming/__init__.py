"""Streaming jobs that update tables incrementally as data arrives and resume from checkpoints."""
