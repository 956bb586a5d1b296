"""Batch jobs that chain operators and publish their tables and reports."""
