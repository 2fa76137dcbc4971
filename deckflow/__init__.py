"""deckflow: a Spark-native catalog ingest, curation, publishing and search library.

A trading-card catalog arrives as a paged JSON feed. deckflow lands the fetched pages as dated
raw snapshots, curates them into flat ``(name, imageUrl)`` rows, publishes one date's rows as a
serving table and answers browse and case-insensitive search requests against it. Every step is
a DataFrame function, so Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"
