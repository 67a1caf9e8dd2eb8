"""Tables and checkpoints for a single run of a plan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere.folders import scratch_folder, create_work_dir
from telemere.sources.data_folder import DataFolder
from telemere.sources.landing import LandingFolder
from telemere.streaming.runner import Run
from telemere.tables import Table


class Workspace:
    """The input data folder and a new working directory on shared storage for one run of a plan.

    `target` is the output table, and `run` configures a streaming query that stops once it has caught up.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data = DataFolder(spark, data_dir)
        self.root = create_work_dir(spark, "plan")
        self.target = self.table("target")
        self.run = Run(self.path("checkpoint"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.path(name))

    @contextmanager
    def landing(self) -> Iterator[LandingFolder]:
        """Yield a temporary landing folder containing all archived lines, and delete it on exit."""
        with scratch_folder(self.spark, "landing") as temp_dir:
            yield self.data.export_landing(f"{temp_dir}/files")

    def copy_bronze(self, flag: str) -> None:
        """Copy Bronze into the target with the `flag` column set to false. Rows added later lack the column."""
        self.target.overwrite(self.data.bronze().withColumn(flag, F.lit(False)))

    def result(self, schema: StructType) -> DataFrame:
        """Read the target table without `ingest_time`, which differs between runs."""
        return self.target.read(self.spark, schema).drop("ingest_time")
