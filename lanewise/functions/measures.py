"""Fact aggregations shared across models. ``condition`` filters the rows being aggregated."""

SPEED_VALUE = "coalesce(weighted_speed, speed)"
HAS_SPEED_WEIGHT = "speed_usable AND speed_obs > 0"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def percentage(count: str, total: str) -> str:
    """Return a count as a percentage of a total, rounded half up to two decimals using integer arithmetic."""
    basis_points = f"(20000L * {count} + {total}) DIV nullif(2L * {total}, 0)"
    return f"CAST(({basis_points}) * 0.01 AS decimal(5,2))"


def sum_of_sums(column: str) -> str:
    """Sum decimal subtotals without widening their type."""
    return f"CAST(sum({column}) AS decimal(28,6))"


def flow_sum(condition: str = "true") -> str:
    """Compute the exact sum of usable flows."""
    return f"sum(IF({condition} AND flow_usable, flow, NULL))"


def flow_count(condition: str = "true") -> str:
    """Count usable flows."""
    return f"count_if({condition} AND flow_usable)"


def flow_mean(condition: str = "true") -> str:
    """Compute the mean of usable flows."""
    return ratio(flow_sum(condition), flow_count(condition))


def speed_count(condition: str = "true") -> str:
    """Count usable speeds."""
    return f"count_if({condition} AND speed_usable)"


def speed_mean(condition: str = "true") -> str:
    """Compute the unweighted mean of usable speeds."""
    return f"avg(IF({condition} AND speed_usable, CAST(speed AS double), NULL))"


def speed_numerator(condition: str = "true") -> str:
    """Sum speed times observation count. Stored with its weight, this can be rolled up to any grain."""
    product = f"CAST({SPEED_VALUE} AS double) * CAST(speed_obs AS double)"
    return f"sum(IF({condition} AND {HAS_SPEED_WEIGHT}, {product}, NULL))"


def speed_weight(condition: str = "true") -> str:
    """Sum the observation counts used in ``speed_numerator``."""
    return f"sum(IF({condition} AND {HAS_SPEED_WEIGHT}, speed_obs, NULL))"


def weighted_speed(condition: str = "true") -> str:
    """Compute the mean speed, weighted by observation count."""
    return ratio(speed_numerator(condition), speed_weight(condition))
