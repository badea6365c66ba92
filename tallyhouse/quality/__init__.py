"""Data quality: profiling, sampling and audits."""
