"""Planning for the next run: read partitioning, table ordering and distribution, and runtime and storage estimates."""
