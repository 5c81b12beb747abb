"""SCD Type 2 history tables for clients, terminals and the passport blacklist."""
