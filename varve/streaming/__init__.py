"""Structured Streaming jobs for ingestion, state management and monitoring.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller adds a checkpoint location
and a trigger, and starts it. No job sets a watermark, because late records must never be dropped.
"""
