"""Statistical fits computed as distributed aggregates.

Each fit reduces the data to a few moment sums with one Spark aggregate per pass; the
driver only solves the resulting small matrices (coefficients, covariances, metrics).
"""
