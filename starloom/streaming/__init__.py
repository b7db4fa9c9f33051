"""Streaming jobs that keep tables up to date between daily runs.

Each job stores its checkpoint, state and tables under one folder and resumes from it without data loss or duplicates.
Rows can arrive months late and none may be dropped, so no job sets a watermark.
"""
