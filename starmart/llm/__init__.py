"""Preparing text corpora for model training: cleaning, near-duplicate search, secret and licence
scans, language identification, mixing, sharding, packing and web-archive conversion.

Every operator takes a DataFrame and the names of the columns it needs, ignores all other columns,
and keeps its own intermediate tables in the shared checkpoint folder.
"""
