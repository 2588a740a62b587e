"""Batch jobs that move data through the data lake. Each is safe to interrupt and rerun."""
