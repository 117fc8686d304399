"""Idempotent batch jobs that maintain tables and reports in an output directory."""
