"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends: every code point up to U+0020 (controls and space).
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters with code point up to U+0020."""
    return F.regexp_replace(text, _EDGE_CONTROLS, "")


def has_visible_text(text: Column) -> Column:
    """True when ``text`` is not NULL and holds a character above U+0020; never NULL."""
    return F.coalesce(text.rlike(r"[^\x00-\x20]"), F.lit(False))
