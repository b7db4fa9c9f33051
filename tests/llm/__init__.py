"""Tests for the corpus operators. All texts, pages and chat turns that they build are synthetic."""
