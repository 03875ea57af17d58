"""Statistical models of order lines, fitted on Spark aggregates."""
