"""Jobs that write to the warehouse, from individual loads to the full nightly run."""
