"""DataFrame transformations for the four pipeline stages: discovery, extraction, cleaning and enrichment."""
