"""Incrementally updated tables: hits, sessions, visitors, lookups and feeds.

Loads are idempotent. Every batch has a name and completed batches are skipped, so a failed job is
resumed by rerunning it from the start. Rows redelivered under another name also have no effect.
"""
