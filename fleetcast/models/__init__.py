"""Forecast models. Each runs as one Spark job over all indexed series in a DataFrame.

The linear models never hold a series in memory. Window functions and aggregates reduce it to a fixed number of
sufficient statistics, a vectorized UDF solves the resulting small linear system, and Spark expands the fit into rows.
"""
