"""Data quality: declarative tests, failing-row reports, audits and profiling."""
