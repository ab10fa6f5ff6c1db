"""Reusable SQL fragments for select expressions."""

# Window frames.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Window specs over bars in date order. Partitions are small, with at most one bar per day.
SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY bar_date"
SYMBOL_PRESET_WINDOW = "PARTITION BY symbol, preset ORDER BY bar_date"


def evaluate_once(expression: str, alias: str) -> str:
    """Wrap an expensive expression in a generator so Spark won't inline it in filters or lambdas."""
    return f"explode(array({expression})) AS {alias}"
