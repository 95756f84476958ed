"""Intermediate steps of the reports and the feed, each exposed as a separate table.

Use these to debug a metric by inspecting its underlying rows. They call the same operators as the
jobs and take the same ``(spark, source)`` arguments.
"""
