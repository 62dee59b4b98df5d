"""Streaming jobs that consume source streams and keep warehouse tables up to date.

Records may be corrected or matched weeks later, so no watermark can safely expire their state.
State is therefore stored in warehouse tables rather than in executor state stores. Every micro-batch
is applied idempotently, which gives exactly-once results.
"""
