"""Batch jobs. Each takes input and output paths, writes its results and is safe to rerun."""
