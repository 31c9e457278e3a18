"""Maintain the latest cleaned version of each review as duplicates and corrections arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.operators.cleaning import clean_columns
from reviewprep.operators.versions import max_row_per_key
from reviewprep.schemas import SPLIT, TEXT_COLUMNS
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.streaming.jobs import StreamJob, table_path

_KEYS = (SPLIT, "_c0")
_VALUES = ("product_id", *TEXT_COLUMNS, "review_date", "loaded_at")

# Order versions by load time. Raw values break ties, so the result is independent of arrival order.
_PRECEDENCE = (
    "loaded_at",
    "review_body",
    "review_headline",
    "product_title",
    "product_id",
    "review_date",
)


def quarantine_path(folder: str) -> str:
    """Return the quarantine path for rows that cannot be upserted because ``_c0`` is null."""
    return f"{folder}/without_id"


def current_reviews(reviews: DataFrame, folder: str) -> StreamJob:
    """Create a job that upserts the latest version of each review, keyed by split and ``_c0``.

    All values in a row come from the same version. If cleaning changes a text, the original is
    stored in ``raw`` to break ties with versions in later batches.
    """
    spark = reviews.sparkSession
    table = KeyedTable(spark, table_path(folder), _KEYS, _get_latest_records)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_id = F.col("_c0").isNotNull()
        invalid_df = batch_df.filter(~has_id)
        invalid_df.write.parquet(
            f"{quarantine_path(folder)}/batch={batch_id}", mode="overwrite"
        )

        latest_df = max_row_per_key(batch_df.filter(has_id), _KEYS, _PRECEDENCE)
        table.upsert(_cleaned(latest_df), batch_id)
        table.compact()

    writer = reviews.writeStream.foreachBatch(upsert_batch)
    return StreamJob(spark, folder, writer, lambda: table.read().drop("raw"))


def _cleaned(reviews: DataFrame) -> DataFrame:
    """Clean the text columns and store the originals of changed values in ``raw``.

    Each original is wrapped in a struct to distinguish a null value from one that was not stored.
    """

    def raw_if_changed(name: str) -> Column:
        raw = F.col("raw")[name]
        return F.when(~raw.eqNullSafe(F.col(name)), F.struct(raw.alias("text"))).alias(
            name
        )

    with_raw_df = reviews.select(*_KEYS, *_VALUES, F.struct(*TEXT_COLUMNS).alias("raw"))
    changed_originals = F.struct(*map(raw_if_changed, TEXT_COLUMNS))
    return clean_columns(with_raw_df, TEXT_COLUMNS).withColumn("raw", changed_originals)


def _get_latest_records(stored: DataFrame) -> DataFrame:
    def get_raw_value(name: str) -> Column:
        if name not in TEXT_COLUMNS:
            return F.col(name)
        raw = F.col("raw")[name]
        return F.when(raw.isNull(), F.col(name)).otherwise(raw["text"])

    versioned_df = stored.withColumn(
        "version", F.struct(*map(get_raw_value, _PRECEDENCE))
    )
    return max_row_per_key(versioned_df, _KEYS, ["version"]).drop("version")
