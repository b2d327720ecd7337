"""Batch loading and auditing of the Gold serving table."""
