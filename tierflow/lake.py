"""Storage paths and table accessors for a data lake."""

from pyspark.sql import SparkSession

from tierflow.marts.tables import GoldTable
from tierflow.operators.quarantine import QUARANTINE_COLUMNS
from tierflow.session import create_temp_dir
from tierflow.sources.filesystem import FileSystem, StateFile
from tierflow.sources.table import Log, Table

UPLOAD_LOG_COLUMNS = """file_id bigint, source string, _date date, file_name string,
    stored_as string, uploads bigint, size_bytes bigint, sha256 string"""
RULE_RESULT_COLUMNS = """run_id string, _date date, table_name string, rule_name string,
    severity string, passed boolean, checked_count bigint, failing_count bigint,
    run_timestamp string"""


class Lake:
    """A data lake with ``bronze``, ``silver``, ``gold`` and ``quarantine`` tiers under one root.

    The root is any path or URI that Spark can access. If each tier has its own bucket or container,
    include a ``{tier}`` placeholder in the root, as in ``hdfs://cluster/{tier}-zone``.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a lake needs a storage root")
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake in the shared checkpoint directory.

        The lake exists for the lifetime of the Spark application.
        """
        return cls(spark, create_temp_dir(spark))

    def path(self, tier: str, *parts: object) -> str:
        """Return the path of a tier, with any ``parts`` appended."""
        template = self.root if "{tier}" in self.root else self.root + "/{tier}"
        return "/".join([template.replace("{tier}", tier), *map(str, parts)])

    def note(self, tier: str, *parts: object) -> StateFile:
        """Return a handle to a small state file under a tier."""
        path = self.path(tier, *parts)
        return StateFile(FileSystem(self.spark, path), path)

    def silver(self, source: str) -> Table:
        """Return a source's table of cleaned records, partitioned by load date."""
        return Table(self.spark, self.path("silver", source), ["_date"])

    def gold(self, table: GoldTable) -> Table:
        """Return the physical table for a gold table definition."""
        return Table(
            self.spark,
            self.path("gold", table.name),
            table.partition_by,
            tiny_partitions=table.tiny_partitions,
            sort_by=table.sort_by,
        )

    @property
    def upload_log(self) -> Log:
        """The upload log, with one row per file landed in bronze."""
        return Log(
            self.spark, self.path("bronze", "_upload_log"), columns=UPLOAD_LOG_COLUMNS
        )

    @property
    def quarantine(self) -> Log:
        """Rejected records from all sources and stages."""
        path = self.path("quarantine", "rejects")
        return Log(self.spark, path, ["_source", "_date"], columns=QUARANTINE_COLUMNS)

    @property
    def rule_results(self) -> Log:
        """Data quality results, with one row per rule and run."""
        return Log(
            self.spark, self.path("silver", "dq_results"), columns=RULE_RESULT_COLUMNS
        )

    @property
    def registry(self) -> Table:
        """The table registry: one row per gold table with its owner, size and last refresh."""
        return Table(self.spark, self.path("silver", "_table_registry"))
