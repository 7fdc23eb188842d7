"""Scans and sinks: input tables, raw JSON landings, layer tables, HTTP pages, JDBC."""
