"""Column expressions shared by the batch and streaming jobs. None of them uses a Python UDF."""
