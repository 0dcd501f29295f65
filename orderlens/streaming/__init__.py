"""Incremental versions of the jobs: Structured Streaming and increment loads.

See :mod:`orderlens.streaming.history` for the pattern they follow
that makes every micro-batch idempotent.
"""
