"""tenderlake: incremental harvesting of paged public-procurement APIs on Spark.

Recorded HTTP responses (notice search pages and the per-notice item, award
result and attached-file calls), the state saved by earlier runs and the
downloaded archives are turned into analysis-ready tables of notices, items,
results and files with DataFrame operators: JSON unnesting, ordered
deduplication and insert-if-absent merging, parent/child expansion, progress
flags, archive indexing and tab-separated import and export.
"""

__version__ = "0.1.0"
