"""Batch jobs. Each reads from and writes to the data lake and is safe to rerun."""
