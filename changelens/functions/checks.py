"""Value checks shared by landing and quality jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text: 8-4-4-4-12 hexadecimal digits, any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Allowed values declared by the source tables' CHECK constraints.
CONTENT_TYPES = ["podcast", "newsletter", "video"]
EVENT_TYPES = ["play", "pause", "finish", "click"]
DEVICES = ["ios", "android", "web-safari", "web-chrome"]

# Tables the capture knows, as schema.table.
KNOWN_TABLES = ["public.content", "public.engagement_events"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_uuid(col) -> Column:
    """True when the text is a UUID (false for NULL)."""
    return F.coalesce(_c(col).rlike(UUID_PATTERN), F.lit(False))


def null_or_in(col, allowed) -> Column:
    """True when the value is NULL or exactly one of ``allowed``."""
    return _c(col).isNull() | _c(col).isin(list(allowed))
