"""Pure-Python reference queries using loops and exact fractions, independent of the Spark code."""
