"""Versioned outputs, where each write creates a new version directory.

Readers use the latest committed version, so a failed run never loses existing data. Old versions
are not cleaned up here; all but the current one can be deleted.
"""

from pyspark.sql import SparkSession

from resaleworks.sources import documents

# Marker file that Spark creates when a write completes.
SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version path in `folder`, after all existing versions, committed or not."""
    versions = [
        int(path[-_VERSION_DIGITS:])
        for path in documents.glob_paths(spark, f"{folder}/{_VERSION_GLOB}")
    ]
    return f"{folder}/v{max(versions, default=0) + 1:0{_VERSION_DIGITS}d}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Commit a version by writing its success marker, making it visible to readers."""
    documents.write_text(spark, f"{version_path}/{SUCCESS_MARKER}", "")


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or `folder` itself if there is none."""
    markers = documents.glob_paths(spark, f"{folder}/{_VERSION_GLOB}/{SUCCESS_MARKER}")
    return f"{folder}/{max(markers).split('/')[-2]}" if markers else folder
