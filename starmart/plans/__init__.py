"""Batch loads for staging, the warehouse (surrogate keys) and the presentation star schema (natural keys)."""
