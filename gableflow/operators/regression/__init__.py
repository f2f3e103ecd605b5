"""Linear regression on Spark.

A single scan aggregates the rows into means and covariances (`moments`). Any number of exact fits and their
errors can be computed from these statistics (`solvers`), so cross-validation, feature selection and backtests
each need only one scan. Feature sets too wide for a dense covariance matrix store only non-zero entries (`sparse`).
"""
