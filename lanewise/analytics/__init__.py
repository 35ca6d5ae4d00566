"""Traffic analytics on the gold layer.

Hourly inputs come from ``gold.total_hours`` and daily inputs from ``gold.daily_total``.
Timestamps are in local time, with no adjustment for daylight saving transitions.
"""
