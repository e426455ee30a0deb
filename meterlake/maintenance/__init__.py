"""Maintenance jobs that update and clean up tables without a full rebuild."""
