"""Reviews exported as CSV."""

from pyspark.sql import DataFrame, SparkSession

from reviewprep.schemas import RAW_COLUMNS, RAW_REVIEW, SPLIT
from reviewprep.scratch import result_path
from reviewprep.sources.split_csv import read_split_csv, write_split_csv
from reviewprep.sources.tables import read_reviews


def csv_split_sink(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the raw reviews to one CSV folder per split and read them back."""
    output_path = result_path(spark, "reviews-csv")
    write_split_csv(
        read_reviews(spark, table_dir).select(SPLIT, *RAW_COLUMNS), output_path
    )
    return read_split_csv(spark, output_path, RAW_REVIEW)
