"""Structured Streaming jobs that incrementally update stored results as documents and changes arrive.

Each ``start_`` function takes a streaming DataFrame and a folder, and resumes from the checkpoint in
that folder when called again. No watermark is used, because documents can arrive months late and must
still be counted. Instead, state is limited to keys and narrow rows, and is stored on disk in RocksDB.
"""
