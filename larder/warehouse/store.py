"""Access to a warehouse folder: its tables, load cursors and audit trail."""

import json
import logging
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from larder.operators.dedupe import last_per_key
from larder.storage.files import Folder
from larder.storage.journal import Journal
from larder.storage.schema import Table, to_ddl
from larder.storage.scratch import create_scratch_folder
from larder.storage.table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a single run of a load.

    For SCD Type 2 tables, `inserted` counts new versions and `closed` counts end-dated ones. In staging loads,
    `rows_rejected` counts excluded source rows; in downstream loads, it counts one entry per row and violated rule.
    """

    load_name: str
    rows_read: int = 0
    rows_rejected: int = 0
    rows_pending: int = 0
    inserted: int = 0
    updated: int = 0
    closed: int = 0
    unchanged: int = 0
    rows_stored: int = 0


class Warehouse:
    """All tables and load state, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def open(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, self.root, table)

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, unaffected by later loads. It is empty if the table was never written."""
        return self.open(table).read()

    def cursor(self, load_name: str) -> dict:
        """Return the load's latest cursor, or an empty dict before its first run."""
        entry = self._journal("cursors", load_name).latest
        return json.loads(entry["workflow_settings"]) if entry else {}

    def cursor_folder(self, load_name: str) -> Folder:
        """Return the folder where a new file is written each time the load's cursor advances."""
        return Folder(self.spark, f"{self.root}/service/cursors/{load_name}")

    def save_cursor(self, load_name: str, cursor: dict) -> None:
        journal = self._journal("cursors", load_name)
        journal.append(
            {
                "workflow_key": load_name,
                "workflow_settings": json.dumps(cursor, sort_keys=True),
                "save_no": journal.length + 1,
            }
        )

    def cursors(self) -> DataFrame:
        """Return the latest cursor for each load: its `workflow_key` and its `workflow_settings` as JSON."""
        history_df = self._read_journals(
            "cursors", "workflow_key string, workflow_settings string, save_no int"
        )
        return last_per_key(history_df, ["workflow_key"], "save_no").drop("save_no")

    def record(self, report: LoadReport) -> LoadReport:
        """Add a run to the audit trail."""
        journal = self._journal("audit", report.load_name)
        journal.append({"run_no": journal.length + 1} | asdict(report))
        log.info("%s", report)
        return report

    def audit(self) -> DataFrame:
        """Return the audit trail: one row per load and `run_no`, with its `LoadReport` counts."""
        count_columns = {field.name: "bigint" for field in fields(LoadReport)[1:]}
        return self._read_journals(
            "audit", to_ddl({"load_name": "string", "run_no": "int"} | count_columns)
        )

    def _journal(self, kind: str, load_name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/service/{kind}/{load_name}")

    def _read_journals(self, kind: str, schema: str) -> DataFrame:
        folder = Folder(self.spark, f"{self.root}/service/{kind}")
        folder.create()
        return self.spark.read.json(
            folder.path, schema, mode="FAILFAST", recursiveFileLookup=True
        )
