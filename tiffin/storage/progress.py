"""A layer's progress log, with one typed Parquet record per committed batch."""

import json
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from tiffin.operators.cursors import Cursor
from tiffin.operators.merge import last_per_key
from tiffin.storage.folder import StorageFolder

_PROGRESS_FOLDER = "progress"
_PROGRESS_SCHEMA = """
    job string, batch int, time_cursors map<string, timestamp_ntz>, id_cursors map<string, bigint>,
    last_id bigint, rows_written bigint, has_updates boolean, folders array<string>, layout string
"""


@dataclass(frozen=True)
class Progress:
    """The committed state of a load.

    Attributes:
        batch: Latest batch number, or 0 before the first commit.
        cursors: High-water mark per source: a timestamp, a source id or an upstream batch number.
        last_id: Maximum ``id`` stored so far.
        rows_written: Total number of rows loaded, including superseded rows.
        has_updates: Whether a later batch may contain a newer row for an existing key.
        folders: Active data folders of the table.
        layout: Table schema and key as JSON, so maintenance jobs can open it without the load definition.
    """

    batch: int = 0
    cursors: dict[str, Cursor] = field(default_factory=dict)
    last_id: int = 0
    rows_written: int = 0
    has_updates: bool = False
    folders: list[str] = field(default_factory=list)
    layout: str = ""


class ProgressLog:
    """Reads and writes progress records for all loads in a layer."""

    def __init__(self, spark: SparkSession, folder: StorageFolder):
        self._spark = spark
        self._folder = folder
        self._latest: dict[str, Progress] = {}

    def create(self) -> None:
        """Create the progress log folder if it does not exist."""
        self._folder.create(_PROGRESS_FOLDER)

    def jobs(self) -> list[str]:
        """Return the names of jobs that have a folder in the progress log."""
        return [
            path.removeprefix(f"{_PROGRESS_FOLDER}/")
            for path in self._folder.find(f"{_PROGRESS_FOLDER}/*")
        ]

    def latest(self, job: str) -> Progress:
        """Return the job's latest committed progress. Records are immutable, so the last one is cached."""
        latest_path = self._folder.find_last(f"{_PROGRESS_FOLDER}/{job}/*/part-*")
        if latest_path is None:
            return Progress()
        cached = self._latest.get(job)
        if cached is None or not latest_path.startswith(
            _get_record_path(job, cached.batch)
        ):
            record_df = (
                self._spark.read.schema(_PROGRESS_SCHEMA)
                .parquet(self._folder.path(latest_path))
                .drop("job")
            )
            fields = record_df.first().asDict()
            cursors = fields.pop("time_cursors") | fields.pop("id_cursors")
            cached = self._latest[job] = Progress(cursors=cursors, **fields)
        return cached

    def save(self, job: str, progress: Progress) -> None:
        """Commit a batch by writing its progress record. This single file makes its rows visible to readers."""
        fields = asdict(progress) | {
            "job": job,
            "time_cursors": {
                name: value
                for name, value in progress.cursors.items()
                if isinstance(value, datetime)
            },
            "id_cursors": {
                name: value
                for name, value in progress.cursors.items()
                if isinstance(value, int)
            },
        }
        record_struct = from_json(
            lit(json.dumps(fields, default=str)), _PROGRESS_SCHEMA
        )
        record_df = self._spark.range(1, numPartitions=1).select(
            inline(array(record_struct))
        )
        record_df.write.parquet(
            self._folder.path(_get_record_path(job, progress.batch))
        )
        self._latest[job] = progress

    def current(self) -> DataFrame:
        """Return the latest progress record for each job."""
        if not self._folder.exists(_PROGRESS_FOLDER):
            return self._spark.createDataFrame([], _PROGRESS_SCHEMA).limit(0)
        reader = self._spark.read.schema(_PROGRESS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return last_per_key(
            reader.parquet(self._folder.path(_PROGRESS_FOLDER)), ["job"], ["batch"]
        )


def _get_record_path(job: str, batch: int) -> str:
    return f"{_PROGRESS_FOLDER}/{job}/{batch:09d}"
