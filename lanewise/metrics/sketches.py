"""Network-wide estimates from mergeable sketches, whose size doesn't grow with the data."""

from pyspark.sql import DataFrame

from lanewise.functions.clock import month_start
from lanewise.functions.expressions import key_hash, named
from lanewise.models.fields import MEASUREMENT_KEY


def approx_speed_quantiles(facts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate speed quantiles per category, by month and overall, with rank error up to 1/``accuracy``."""
    speeds_df = facts.filter(
        "is_full_hour AND speed_usable AND vehicle_category IS NOT NULL"
    ).selectExpr(
        "vehicle_category",
        f"{month_start('measure_date')} AS month_start",
        "double(speed) AS speed",
    )
    grain = ["vehicle_category", "month_start"]
    quantiles_expr = f"percentile_approx(speed, array(0.15, 0.5, 0.85), {accuracy})"
    return (
        speeds_df.groupingSets([grain, grain[:1]], *grain)
        .agg(*named(n_hours="count(*)", q=quantiles_expr))
        .selectExpr(*grain, "n_hours", "q[0] AS p15", "q[1] AS p50", "q[2] AS p85")
    )


def approx_distinct_measurements(
    measurements: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct measurement and site counts per day, per month and overall with HyperLogLog.

    Records in excess of the key count are redeliveries. Only the daily sketches are shuffled,
    then merged for the other levels. The default precision gives about 0.8 percent error.
    """
    daily_sketches_df = (
        measurements.filter("measure_date IS NOT NULL")
        .selectExpr("measure_date", "site_id", f"{key_hash(MEASUREMENT_KEY)} AS key")
        .groupBy("measure_date")
        .agg(
            *named(
                n_records="count(*)",
                keys=f"hll_sketch_agg(key, {log2_registers})",
                sites=f"hll_sketch_agg(site_id, {log2_registers})",
            )
        )
    )
    levels_expr = f"stack(3, 'day', measure_date, 'month', {month_start('measure_date')}, 'all', NULL)"
    return (
        daily_sketches_df.selectExpr("*", f"{levels_expr} AS (level, period)")
        .groupBy("level", "period")
        .agg(
            *named(
                n_records="sum(n_records)",
                approx_keys="hll_sketch_estimate(hll_union_agg(keys))",
                approx_sites="hll_sketch_estimate(hll_union_agg(sites))",
            )
        )
    )
