"""Streaming jobs that incrementally update tables as extract files arrive.

Claims can be more than a year late and duplicates can arrive at any time, so no job sets a watermark:
late data is never dropped. Per-key state is small and stored in RocksDB. Every job keeps its
checkpoint alongside its table and writes each batch idempotently, so a stopped job can simply be
restarted on the same folder.
"""
