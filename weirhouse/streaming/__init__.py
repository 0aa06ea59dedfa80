"""Structured Streaming counterparts of the batch jobs. All of them resume from checkpoints."""
