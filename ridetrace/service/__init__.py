"""Observed service metrics: travel times, regularity, punctuality and data completeness."""
