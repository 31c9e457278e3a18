"""Read and write CSV with headers, partitioned by split, with a lossless round trip.

Null is written as an empty field and '' as ``""``, so no string is reserved as a null marker.
Leading and trailing whitespace is preserved, and quoted fields may span multiple lines.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reviewprep.functions.names import quoted_columns
from reviewprep.schemas import SPLIT
from reviewprep.sources.dialect import QUOTING
from reviewprep.storage import Storage, escape_glob_path

# An explicit line separator stops the parser from detecting one and rewriting carriage returns.
_DIALECT = {**QUOTING, "header": True, "lineSep": "\n"}

# Multiline CSV files are not splittable, so limit their size.
_RECORDS_PER_FILE = 1_000_000


def write_split_csv(df: DataFrame, folder: str, expected: Sequence[str] = ()) -> None:
    """Write ``df`` to ``folder/split=<name>`` partitions, overwriting any existing output.

    An ``expected`` split with no rows gets a header-only file, so its readers always find one.
    """
    df.write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
        partitionOverwriteMode="static",
    ).partitionBy(SPLIT).csv(folder, mode="overwrite")

    storage = Storage(df.sparkSession, folder)
    for path in (f"{folder}/{SPLIT}={split}" for split in expected):
        if not storage.exists(path):
            df.drop(SPLIT).filter(F.lit(False)).write.options(**_DIALECT).csv(path)


def read_split_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_split_csv``: ``split``, then the other columns of ``schema``."""
    fields = [field for field in schema if field.name != SPLIT]
    # The reader converts any value equal to nullValue to null, even if quoted. The default would
    # match ''; with a random sentinel, only unquoted empty fields become null.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    df = reader.csv(
        escape_glob_path(folder), StructType([*fields]).add(SPLIT, StringType())
    )
    return df.select(SPLIT, *quoted_columns(field.name for field in fields))
