"""Reusable DataFrame operators: projections, gates, latest-per-key, rollups, graphs."""
