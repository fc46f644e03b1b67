"""Materialized tables maintained by Structured Streaming.

No job sets a watermark, so late data is never dropped and the final table is independent of
arrival order and batch boundaries.
"""
