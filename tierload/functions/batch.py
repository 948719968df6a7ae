"""Batch ids of the form `<job>_<yyyyMMddHHmmss>`, the load time they carry, and
timestamp text normalization."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierload.functions.text import col_

BATCH_TIME_FORMAT = "yyyyMMddHHmmss"
_PY_BATCH_TIME_FORMAT = "%Y%m%d%H%M%S"


def batch_id(job_name: str, at: datetime) -> str:
    """Batch id for a job started at `at` (UTC)."""
    return f"{job_name}_{at.strftime(_PY_BATCH_TIME_FORMAT)}"


def utc_from_micros(micros: int | None) -> datetime | None:
    """The UTC time `micros` after 1970; unlike a fetched timestamp it does not depend on the driver's time zone."""
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def batch_time(batch: Column | str) -> Column:
    """Load time carried by a batch id: the text after the last `_`, read as
    yyyyMMddHHmmss (session time zone, UTC in this library). NULL when the id
    has no `_` or the suffix is not such a time."""
    b = col_(batch)
    suffix = F.substring_index(b, "_", -1)
    return F.when(b.contains("_") & suffix.rlike("^[0-9]{14}$"), F.try_to_timestamp(suffix, F.lit(BATCH_TIME_FORMAT)))


STANDARD_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def normalize_timestamp(text: Column | str, pattern: str, out: str = STANDARD_TIMESTAMP) -> Column:
    """Re-format timestamp text written with `pattern`; bad or NULL text gives NULL."""
    return F.date_format(F.try_to_timestamp(col_(text), F.lit(pattern)), out)


def format_timestamp(ts: Column | str, out: str = STANDARD_TIMESTAMP) -> Column:
    """Format a timestamp column as text (session time zone, UTC here)."""
    return F.date_format(col_(ts), out)
