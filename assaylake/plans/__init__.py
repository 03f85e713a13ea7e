"""Idempotent batch jobs that chain operators and save their results."""
