"""Text normalization for matching names and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Convert text to lowercase Unicode NFC, collapse repeated spaces and trim. Accents are preserved."""
    # Use pandas because Spark has no Unicode normalization and Arrow's never composes characters.
    to_nfc = F.pandas_udf(lambda batch: batch.str.normalize("NFC"), "string")
    return F.trim(F.regexp_replace(F.lower(to_nfc(text)), " {2,}", " "))
