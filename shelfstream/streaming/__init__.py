"""Structured Streaming jobs.

Each `start_*` function takes input and output locations and returns a `runner.RunningJob`. By default
the job processes all available input and stops; with `every="30 seconds"` it keeps running. When restarted
with the same output, it resumes from its checkpoint, and micro-batch retries are idempotent.

Order-independent counts use Spark's state store. Stock depends on the order of movements, and a stateful
operator would cause skew by routing all of a bestseller's movements through one task. Stock is therefore
computed in `foreachBatch` by the batch operators, which split hot keys, with a persisted table as state.
"""
