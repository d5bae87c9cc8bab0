"""Structured Streaming versions of the jobs, with replay-safe sinks and restartable checkpoints."""
