"""End-to-end jobs, updatable trip tables and the named queries."""
