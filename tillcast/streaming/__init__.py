"""Streaming jobs. Each run resumes where the previous one stopped and processes available files.

Late data is never dropped, so there are no watermarks. Running totals are stored in RocksDB on the
executors' disks, and each micro-batch writes only its changes.
"""
