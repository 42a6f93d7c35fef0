"""Whole jobs: warehouse builds, checks and the analytics report."""
