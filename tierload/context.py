"""Run context: the values a load stamps on its rows and audit entries.

Passing them in (rather than reading the clock inside a job) makes a retry
with the same context produce the same rows, so idempotent overwrites work.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from tierload.functions.batch import batch_id

FILE_MESSAGE_ID = 999999  # message id stamped on lines landed from files
NEVER_LOADED = datetime(1900, 1, 1, tzinfo=timezone.utc)  # mark when nothing qualifies


@dataclass(frozen=True)
class RunContext:
    """One run of a load: batch id, run time and lineage parameters."""

    job_name: str
    run_time: datetime
    object_name: str = "ord_orders"
    application: str = "tierload"
    created_by: str = "tierload"
    source_key: str | None = None
    file_name: str | None = None
    batch: str | None = field(default=None)

    @property
    def batch_id(self) -> str:
        return self.batch or batch_id(self.job_name, self.run_time)

    def with_(self, **changes) -> "RunContext":
        values = {**self.__dict__, **changes}
        return RunContext(**values)
