"""Data quality checks for the feed, the stored files and the values gold does not validate."""
