"""Data quality checks for branch feeds and source systems."""
