"""Batch jobs. Each takes an input and a target, publishes atomically and is safe to rerun."""
