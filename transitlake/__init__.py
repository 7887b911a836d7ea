"""Spark-native analytics for city-bus telemetry.

Raw vehicle-position snapshots (nested JSON polled every five minutes) become
date-partitioned silver tables of line activity and vehicle positions, enriched
with an operator registry scraped from web pages. On top of them sit fleet
reports, vehicle tracks with distances, GTFS route geometry and map layers,
data-quality audits and streaming jobs that keep everything current.

Every operator is a function from DataFrames to a DataFrame; paths, time zone
and parameters are arguments, and the caller triggers the only action.
"""

__version__ = "0.1.0"
