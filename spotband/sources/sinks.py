"""Writers for result tables.

Each result is written to a named subdirectory of the job's output directory. A rerun overwrites only
that result, never the output directory itself or anything in it that this library did not write.
"""

from pyspark.sql import DataFrame, SparkSession

from spotband.functions.values import ColumnLike
from spotband.sources import files
from spotband.sources.tables import CSV_DIALECT


def prepare_result_folder(spark: SparkSession, output: str, name: str) -> str:
    """Return the path ``output/name``, creating a marker file that lets later runs overwrite it."""
    path = f"{output}/{name}"
    marker_path = f"{output}/.{name}.spotband"
    if not files.exists(spark, marker_path):
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier result and will not be replaced"
            )
        files.write_json(spark, marker_path, name)
    return path


def write_parquet(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``rows`` to ``output/name`` as Parquet and read the result back."""
    path = prepare_result_folder(rows.sparkSession, output, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``rows`` to ``output/name`` as CSV files with headers and read the result back."""
    path = prepare_result_folder(rows.sparkSession, output, name)
    options = {"header": "true", **CSV_DIALECT}
    rows.write.mode("overwrite").options(**options).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(**options).csv(path)


def write_report(
    rows: DataFrame, output: str, name: str, *sort_cols: ColumnLike
) -> DataFrame:
    """Write a single sorted CSV file. Use only for results whose size does not grow with the input."""
    return write_csv(rows.repartition(1).sortWithinPartitions(*sort_cols), output, name)


WRITERS = {"parquet": write_parquet, "csv": write_csv}
