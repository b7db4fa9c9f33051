"""Predictive models built on the silver tables.

Numeric features use Spark ML's linear models. High-cardinality features such as IDs and names use per-key effects
that are computed by aggregation and applied with joins, so no model has to fit in a single machine's memory.
"""
