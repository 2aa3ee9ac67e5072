"""Spark jobs that curate news at scale.

Fetched feed items become a ranked, duplicate-free daily selection: items are
normalised and sieved, triaged by pluggable models, deduplicated by exact
link, vector cosine and headline trigrams, and the best stories of each day
are published; published articles expire, leave the sitemap and are
archived, and health and calibration reports watch every table.

Layout: ``functions`` (column expressions), ``sources`` (tables, feeds,
pages, snapshots), ``operators`` (DataFrame transformations), ``plans``
(jobs over a folder of tables) and ``streaming`` (micro-batch runs).
"""
