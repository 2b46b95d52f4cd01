"""Input table schemas, the run file format and shared storage access."""
