"""DataFrame-in, DataFrame-out operators.

Every operator takes its input tables as DataFrames plus keyword arguments
whose defaults are the shop's standard thresholds, and returns a lazy
DataFrame with snake_case columns. Nothing is collected to the driver.
"""
