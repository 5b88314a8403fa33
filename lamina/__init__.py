"""lamina: layered loads of taxonomic-publication metadata on Spark.

Raw feeds (JSON responses, CSV drops, crawled web pages, an append-only file
status log and scheduler task events) are refined into typed trusted tables and
a per-journal dashboard mart.  Every step is a DataFrame plan: date-windowed
replace-by-key loads, current state from an append-only log, grouped feed
statistics, and emptiness, uniqueness and freshness gates with audit rows.
"""

__version__ = "0.1.0"
