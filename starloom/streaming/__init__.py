"""Structured Streaming jobs: order-line totals, continuous fact loads, customer changes.

All three read file streams (new Parquet files arriving in a folder) with
declared schemas, keep their progress in a checkpoint under the shared
folder, and can be stopped and restarted at any point: a restart resumes
from the checkpoint, and every micro-batch's writes are idempotent, so a
replayed batch changes nothing.
"""
