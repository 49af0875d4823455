"""Batch jobs. Each takes its inputs, a run time and a warehouse, and is safe to rerun."""
