"""DataFrame operators over histories of full snapshots.

A history is a DataFrame with a ``snapshot_date`` column, as returned by ``varve.lake.reader.read_history``.
"""
