"""Readers for the raw inputs: landed bronze snapshots, raw feed payloads, the
scraped line registry, stored registry pages and the GTFS schedule."""
