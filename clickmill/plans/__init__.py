"""The batch pipeline: one job per layer, run in dependency order with data quality gates."""
