"""Data sources (JDBC databases and file exports) and their catalogs."""
