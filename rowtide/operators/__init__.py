"""Transformations for versioned tables and event logs. Operators take and return DataFrames or tables."""
