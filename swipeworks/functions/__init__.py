"""Column expressions for dates, times, keys and card rules, using only built-in Spark functions."""
