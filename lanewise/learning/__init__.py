"""Models trained on the gold layer.

Per-series models are fitted with aggregations, for all series at once. ``hourly_totals`` is the
output of ``gold.total_hours`` and ``daily_totals`` is the output of ``gold.daily_total``.
"""
