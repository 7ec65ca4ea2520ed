"""Helpers for database identifiers, which may contain spaces, dots, brackets, quotes and accents."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column ``name`` without treating dots as struct field access."""
    return F.col(quote_identifier(name))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
