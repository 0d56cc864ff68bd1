"""Batch jobs. Each takes its input and a target directory, and is safe to rerun."""
