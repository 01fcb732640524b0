"""The split of labelled documents into those learned from and those held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """CRC-32 of the id's text modulo 5; fold 0 is held out.  Null for a null id, which is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def held_out(doc_id: Column) -> Column:
    return F.coalesce(fold(doc_id) == 0, F.lit(False))
