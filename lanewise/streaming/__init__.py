"""Structured Streaming jobs for the bronze, silver and gold layers.

Corrections can arrive arbitrarily late, so no stream uses a watermark or drops late data. On
restart, Spark replays the micro-batch that was in progress, so every writer here is
idempotent: processing a micro-batch twice produces the same tables.
"""
