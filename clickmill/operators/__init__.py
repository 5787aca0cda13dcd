"""Reusable DataFrame transformations, independent of table paths and job orchestration."""
