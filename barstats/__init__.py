"""Session statistics for intraday futures bars on Spark.

Reads and validates OHLCV bars of any number of contracts, places each bar in New York
time and a market session, rolls bars up to sessions, days and months, classifies days by
range, and derives streaks, correlations, trends, conditional probabilities, rules,
forecasts and contract comparisons, all as lazy DataFrame functions.
"""
