"""Streaming jobs that update tables incrementally as trip files arrive in source directories.

Records can arrive months late, so no job uses a watermark or drops late data. Every job can be
stopped and restarted with the same arguments; replaying a micro-batch is idempotent.
"""
