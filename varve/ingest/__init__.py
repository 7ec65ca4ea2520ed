"""Ingestion jobs: weekly full loads, incremental loads, verification and run logging."""
