"""Configuration options for a pipeline run."""

from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from tiffin.operators.constraints import OnViolation


class CursorMode(StrEnum):
    """How a staging cursor tracks progress.

    ``SOURCE`` uses the source's own id or timestamp, which skips late-arriving rows. ``ARRIVAL`` also
    reads every row fetched or published since the last run, so none are missed.
    """

    SOURCE = "source"
    ARRIVAL = "arrival"


class OnConflict(StrEnum):
    """Whether to keep a document's first version or overwrite it with later versions."""

    IGNORE = "ignore"
    UPDATE = "update"


@dataclass(frozen=True)
class LoadOptions:
    """Load settings. ``lookback`` is the window reread before a time cursor; rereading is idempotent."""

    follow: CursorMode = CursorMode.SOURCE
    lookback: timedelta = timedelta(0)
    on_conflict: OnConflict = OnConflict.IGNORE
    on_violation: OnViolation = OnViolation.REJECT

    def __post_init__(self):
        for name, enum_cls in (
            ("follow", CursorMode),
            ("on_conflict", OnConflict),
            ("on_violation", OnViolation),
        ):
            object.__setattr__(self, name, enum_cls(getattr(self, name)))
        if self.lookback < timedelta(0):
            raise ValueError("A negative look-back would skip rows.")


DEFAULT_OPTIONS = LoadOptions()
