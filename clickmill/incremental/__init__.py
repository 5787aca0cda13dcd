"""Idempotent jobs that update existing tables incrementally instead of rebuilding them."""
