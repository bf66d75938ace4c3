"""Data quality gates that can fail a run, and audits that help diagnose the issues."""
