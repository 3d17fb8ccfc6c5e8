"""Data quality checks that detect invalid trips and exclude them from the metrics."""
