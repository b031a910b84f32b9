"""Reports on prices, data quality, crawling and listing lifecycles. Each takes and returns DataFrames."""
