"""A card-fraud data warehouse on Spark: daily loads, SCD Type 2 dimensions, fraud rules and reports."""

__version__ = "0.1.0"
