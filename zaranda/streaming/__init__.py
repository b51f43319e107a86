"""Structured Streaming jobs.

Corrections can arrive months late and must still be applied, so no job sets a watermark. Each job
either keeps a few aggregates per key in Spark's state store or relies only on its output table.
Every job resumes from its checkpoint without losing or duplicating rows.
"""
