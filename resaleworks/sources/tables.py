"""Read and write Parquet tables and the modeling table (Parquet or CSV)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.schemas import MODELING_SCHEMA, MODELING_COLUMNS, TABLE_SCHEMAS
from resaleworks.sources.snapshots import CSV_OPTIONS
from resaleworks.sources.versions import current_version_path, next_version_path

MODELING_CSV = "modeling_table.csv"


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at `path` with the declared schema of table `name`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as a new version of an output table and read it back."""
    path = next_version_path(df.sparkSession, f"{folder}/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed version of a table written by `replace_table`."""
    return spark.read.parquet(current_version_path(spark, f"{folder}/{name}"))


def replace_modeling_csv(sales: DataFrame, folder: str) -> DataFrame:
    """Write the modeling columns as a new version of `modeling_table.csv`, and read them back."""
    path = next_version_path(sales.sparkSession, f"{folder}/{MODELING_CSV}")
    sales.select(*MODELING_COLUMNS).write.options(**CSV_OPTIONS).csv(path)
    return (
        sales.sparkSession.read.schema(MODELING_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def read_modeling_table(spark: SparkSession, path: str) -> DataFrame:
    """Read sales for training from Parquet, or from CSV with a header if `path` ends in .csv.

    Splitting and resampling are keyed on `row_id`. If it is missing, it is derived from
    `listing_id`, falling back to the row's position in its file.
    """
    version_path = current_version_path(spark, path)
    if path.endswith(".csv"):
        raw_df = spark.read.csv(version_path, header=True, multiLine=True, escape='"')
        dtypes = spark.createDataFrame([], MODELING_SCHEMA).dtypes
        sales = raw_df.withColumns(
            {name: _cast_from_string(name, dtype) for name, dtype in dtypes}
        )
        # A multi-line CSV file is read as one split, so these IDs follow record order.
        position_id = F.monotonically_increasing_id()
    else:
        sales = spark.read.schema(
            f"row_id bigint, listing_id string, {MODELING_SCHEMA}"
        ).parquet(version_path)
        position_id = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    id_exprs = {
        "row_id": F.col("row_id").cast("bigint"),
        "listing_id": F.when(F.isnotnull("listing_id"), F.xxhash64("listing_id")),
    }
    row_id = F.coalesce(
        *[expr for name, expr in id_exprs.items() if name in sales.columns], position_id
    )
    return sales.select(row_id.alias("row_id"), *MODELING_COLUMNS)


def _cast_from_string(name: str, dtype: str) -> Column:
    """Cast a string column, accepting integers like '12.0' from tools without nullable ints."""
    col = F.col(name)
    return (
        col.cast("decimal(38, 6)").cast(dtype)
        if dtype in ("int", "bigint")
        else col.cast(dtype)
    )
