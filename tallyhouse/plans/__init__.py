"""Batch jobs with idempotent writes, safe to rerun after an interruption."""
