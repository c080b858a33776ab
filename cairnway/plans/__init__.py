"""Batch jobs, grouped by domain.

Each subpackage implements its logic as DataFrame transformations. ``queries`` runs them against a
directory of tables, and ``sql`` holds the equivalent DuckDB queries that the tests use as a
reference.
"""
