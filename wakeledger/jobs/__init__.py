"""Idempotent batch jobs that apply the transformations in ``plans`` and persist the results."""
