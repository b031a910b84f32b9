"""Skew-resistant DataFrame operations for data in which a single key holds a large share of the rows."""
