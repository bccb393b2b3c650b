"""Structured Streaming versions of the loaders and of the news dimension and fact maintenance.

Streams read landed responses or raw rows as file streams with a declared
schema.  Progress lives in a checkpoint folder per query, so a stopped query
restarted with the same checkpoint neither loses nor repeats input files.
"""
