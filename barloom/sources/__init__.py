"""Readers and writers for input tables, raw CSV files, JSON requests and job-managed tables."""
