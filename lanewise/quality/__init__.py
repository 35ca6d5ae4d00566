"""Data quality checks, audits and profiling for the bronze, silver and gold layers."""
