"""Continuous forms of the jobs on Structured Streaming.

Each job takes a streaming DataFrame, an output folder and a checkpoint
folder and returns a started query. Event time is declared with a bounded
disorder (``withWatermark``) so state is evicted once time has passed;
progress, state and output commits live in the checkpoint, so a stopped job
restarts where it left off without losing or repeating results.
"""
