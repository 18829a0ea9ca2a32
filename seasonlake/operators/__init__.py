"""Load steps and table maintenance operations."""
