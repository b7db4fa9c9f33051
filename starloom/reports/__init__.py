"""Reports over the silver and gold tables. Each takes DataFrames and returns a DataFrame.

A line is a row of the silver ``order_items`` table: one product in one order. String columns are grouped by
exact value, without normalization, and nulls form their own group.
"""
