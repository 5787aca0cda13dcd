"""Tests for the text operators. All texts, pages and credentials are synthetic."""
