"""Data quality: declarative checks, the two quality gates, and source and warehouse audits."""
