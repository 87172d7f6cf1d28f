"""Data quality checks for missing, inconsistent or implausible data."""
