"""Archive a landing folder as two tables (file listing and lines), and export the lines back to loadable files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere import folders
from telemere.functions.times import after_epoch
from telemere.operators.ordering import add_row_numbers_by_block
from telemere.sources.landing import LandingFolder, source_file_name


def list_landing_files(spark: SparkSession, landing: LandingFolder) -> DataFrame:
    """Return the name, modification time and size of each non-empty file, without opening any files."""
    return landing.files(spark).select(
        source_file_name().alias("file_name"),
        after_epoch(F.unix_micros("modificationTime")).alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


def read_landing_lines(spark: SparkSession, landing: LandingFolder) -> DataFrame:
    """Read all lines, numbered from 1 per file name. Large files are read in multiple splits."""
    lines = landing.lines(spark).select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
    numbered_df = add_row_numbers_by_block(
        lines, ["file_name"], ["path", "block_start"]
    )
    return numbered_df.select(
        "file_name", F.col("row_no").alias("line_no"), "line_text"
    )


def filter_by_file_glob(df: DataFrame, pattern: str) -> DataFrame:
    """Return the archived rows whose `file_name` matches a glob, using the same rules as `LandingFolder.pattern`."""
    return df.filter(
        F.col("file_name").rlike(folders.glob_to_regex(df.sparkSession, pattern))
    )


def export_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines to a new folder as a few large files for ingestion, without a shuffle."""
    lines.select("line_text").write.text(folder)
