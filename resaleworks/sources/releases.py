"""Read and parse the metadata and serving documents of model releases, from a table or files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.vectors import REGRESSOR_SCHEMA
from resaleworks.runtime import create_small_df
from resaleworks.schemas import CATEGORICALS, NUMERICS
from resaleworks.sources import documents
from resaleworks.sources.versions import current_version_path

METADATA_FILE = "metadata.json"
SERVING_FILE = "serving.json"

OFFSETS_SCHEMA = "struct<p10 double, p90 double>"
CASE_INPUT_SCHEMA = "struct<{}, {}>".format(
    ", ".join(f"{name} string" for name in CATEGORICALS),
    ", ".join(f"{name} double" for name in NUMERICS),
)
METADATA_SCHEMA = f"""
    trained_on date, data_file string, n_rows bigint, gpu boolean, target_transform string,
    versions map<string, string>, round_limit int,
    targets map<string, struct<
        model string, sampling string, kept string, best_params map<string, string>,
        metrics struct<rmse double, mae double, r2 double>, sweep_best_rmse double,
        n_train bigint, n_test bigint, band_log_offsets {OFFSETS_SCHEMA}, band_test_coverage double
    >>
"""
SERVING_SCHEMA = f"""
    trained_on date,
    targets map<string, struct<
        prep struct<
            numeric array<string>, categorical array<string>, impute_median array<double>,
            scale_mean array<double>, scale_std array<double>, categories map<string, array<string>>
        >,
        regressor {REGRESSOR_SCHEMA},
        band_log_offsets {OFFSETS_SCHEMA},
        parity array<struct<input {CASE_INPUT_SCHEMA}, expected double>>
    >>
"""


def read_release_files(
    spark: SparkSession, folders: Sequence[str] | Mapping[int, str]
) -> DataFrame:
    """Read releases from directories that contain a metadata document, serving document or both.

    Directories passed without release IDs are numbered from 1. `model_folder` is the path to a
    release's saved models, if it has any.
    """
    folders_by_id = (
        folders if isinstance(folders, Mapping) else dict(enumerate(folders, start=1))
    )
    records = []
    for release_id, folder in folders_by_id.items():
        version_path = current_version_path(spark, folder)
        json_columns = {
            column: documents.read_text(spark, f"{version_path}/{name}")
            for column, name in (
                ("metadata_json", METADATA_FILE),
                ("serving_json", SERVING_FILE),
            )
            if documents.exists(spark, f"{version_path}/{name}")
        }
        if json_columns:
            records.append(
                {"release_id": release_id, "model_folder": version_path, **json_columns}
            )
    if not records:
        raise FileNotFoundError(
            f"There is no {SERVING_FILE} or {METADATA_FILE} in {list(folders_by_id.values())}."
        )
    schema = "release_id bigint, metadata_json string, serving_json string, model_folder string"
    return create_small_df(spark, records, schema).selectExpr(
        "release_id",
        "date(get_json_object(nvl(serving_json, metadata_json), '$.trained_on')) AS trained_on",
        "metadata_json",
        "serving_json",
        "model_folder",
    )


def parse_served_targets(releases: DataFrame) -> DataFrame:
    """Parse the serving documents into one row per release and target, with the target's fields."""
    entries = F.explode(F.from_json("serving_json", SERVING_SCHEMA)["targets"]).alias(
        "target", "entry"
    )
    return (
        releases.select("release_id", "trained_on", entries)
        .select("*", "entry.*")
        .drop("entry")
    )


def parse_trained_targets(releases: DataFrame) -> DataFrame:
    """Flatten the metadata to one row per release and target; `exported` flags served targets."""
    served = F.json_object_keys(F.get_json_object("serving_json", "$.targets"))
    return (
        releases.withColumns(
            {"run": F.from_json("metadata_json", METADATA_SCHEMA), "served": served}
        )
        .select("*", F.explode("run.targets").alias("target", "entry"))
        .selectExpr(
            "release_id",
            "target",
            "trained_on",
            "run.n_rows",
            "run.round_limit",
            "entry.model AS learner",
            "entry.sampling",
            "entry.kept",
            "entry.best_params",
            "entry.metrics.*",
            "entry.sweep_best_rmse",
            "entry.band_log_offsets.*",
            "entry.band_test_coverage AS coverage",
            "entry.n_train",
            "entry.n_test",
            "coalesce(array_contains(served, target), false) AS exported",
        )
    )
