"""Streaming queries that incrementally update stored tables.

Events are accepted however late they arrive, so a watermark could never evict state. State that
grows with the events, such as the titles behind an exact distinct count, is therefore stored in
sorted Parquet, from which a micro-batch reads only its own users and dates. Every step is
idempotent, so restarting from the stream's checkpoint neither loses nor duplicates data.
"""
