"""Data quality checks and audits that report dropped, truncated, defaulted or unreliable data in the abstract."""
