"""DataFrame-to-DataFrame operators: silver tables, fleet reports, tracks,
schedule geometry, registry extraction, spatial joins and data quality."""
