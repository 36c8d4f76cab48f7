"""Pre-load data quality checks on the feeds and post-load reconciliation of the star schemas."""
