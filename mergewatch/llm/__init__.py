"""Text-corpus preparation: archives, filters, deduplication, tokens and packing.

Each module holds one operator over a table of texts or pages. The operators
read whole tables as Spark jobs, keep per-task memory bounded, and store the
intermediate tables they read more than once in the cluster's shared
checkpoint folder. ``jobs`` applies them to a folder of landed tables.
"""
