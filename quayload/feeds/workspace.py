"""Per-run directory for tables, on storage shared by all executors."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayload.session import get_shared_scratch_dir
from quayload.sinks.catalog import TableName
from quayload.sinks.table import Table
from quayload.storage import Storage, join_path


@dataclass(frozen=True)
class Workspace:
    """A run's working directory. It outlives the run because results read its tables lazily."""

    root: str
    run_id: str

    @classmethod
    def new(cls, spark: SparkSession) -> Workspace:
        run_id = uuid.uuid4().hex[:16]
        root = join_path(get_shared_scratch_dir(spark), f"quayload-{run_id}")
        return cls(Storage(spark).qualify(root), run_id)

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def table(self, name: str, **settings) -> Table:
        """Return a path-based table with no catalog entry."""
        return Table(self.path(name), **settings)

    def named_table(self, name: str, **settings) -> Table:
        """Return a table with a catalog name unique to this run."""
        return Table(self.path(name), TableName(f"{name}_{self.run_id}"), **settings)


def build_job_argument(table: Table | None, **settings) -> str:
    """Build a job's JSON argument from its settings and optional target table."""
    if table is None:
        return json.dumps(settings)
    target = {
        "table_location": table.location,
        "table_format": table.format,
        "partition_by": table.partition_by,
    }
    if name := table.name:
        target |= {"catalog": name.catalog, "db": name.database, "table": name.table}
    return json.dumps({**settings, **target})
