"""Data lake health reports built from the run log, file listing and stored schemas.

Reports read only metadata, never business data. Database and table names are always compared exactly.
"""
