"""Structured Streaming jobs.

Each job is a function that takes streaming DataFrames and an output folder and returns a `DataStreamWriter`
with its sink and checkpoint configured, so the caller only sets a trigger and starts it. No job uses a
watermark: late and redelivered rows are always handled, and results do not depend on micro-batch boundaries.

The `stream_*` functions replay a data folder through a job and return its output.
"""
