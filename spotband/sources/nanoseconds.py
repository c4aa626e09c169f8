"""Support for nanosecond Parquet timestamps, which Spark can read only as longs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, pmod, timestamp_add

from spotband.functions.values import ColumnLike, as_column, wall_clock

NANOS_PER_MICRO = 1000
EPOCH = datetime(1970, 1, 1)


def enable_nanos_as_long(spark: SparkSession) -> None:
    """Enable reading nanosecond Parquet timestamps as longs. Other files are unaffected."""
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def find_timestamp_columns(df: DataFrame, integer_cols: Sequence[str]) -> list[str]:
    """Return the integer columns marked as nanosecond timestamps in the first file's Parquet footer."""
    if not integer_cols:
        return []
    spark = df.sparkSession
    apache = spark._jvm.org.apache
    uri = spark._jvm.java.net.URI(df.inputFiles()[0])
    input_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        apache.hadoop.fs.Path(uri), spark._jsc.hadoopConfiguration()
    )
    reader = apache.parquet.hadoop.ParquetFileReader.open(input_file)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        logical_types = {
            field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields
        }
    finally:
        reader.close()
    return [
        name
        for name in integer_cols
        if logical_types.get(name, "").startswith("TIMESTAMP(NANOS")
    ]


def nanos_to_timestamp_ntz(nanos: ColumnLike) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz``, rounding down to the microsecond."""
    floored_nanos = as_column(nanos) - pmod(as_column(nanos), NANOS_PER_MICRO)
    micros = call_function("div", floored_nanos, lit(NANOS_PER_MICRO))
    return timestamp_add("MICROSECOND", micros, wall_clock(EPOCH))
