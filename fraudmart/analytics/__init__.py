"""Reports and leads for investigators and management."""
