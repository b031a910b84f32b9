"""Models that learn prices, thresholds, labels, keywords and locations from listings instead of hard-coding them.

Large tables are scanned a small, fixed number of times. Iterative algorithms run on their aggregates.
"""
