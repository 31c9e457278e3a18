"""Jobs that read a data folder of CSV shards and JSON lookups."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.profiling import missing_report
from reviewprep.plans.inferred import clean_inferred_reviews
from reviewprep.plans.preparation import prepare_cleaned, select_features
from reviewprep.plans.steps import DEFAULTS, RESERVED_NAMES, Settings, clean_reviews
from reviewprep.schemas import FEATURE_COLUMNS, RAW_COLUMNS, SPLIT, SPLITS, TEXT_COLUMNS
from reviewprep.scratch import checkpoint, stage
from reviewprep.sources.folder import DEFAULT_ROUTES, ROLES, DataFolder
from reviewprep.sources.inference import infer_shard_types, inferred_missing_report
from reviewprep.sources.lookups import Lookups
from reviewprep.sources.shards import Shards
from reviewprep.sources.split_csv import read_split_csv, write_split_csv
from reviewprep.sources.tables import overwrite_table
from reviewprep.sources.validation import validate_records
from reviewprep.storage import Storage

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderRunResult:
    """Inputs and outputs of a run. Fields for jobs that were not requested are None."""

    shards: Shards | None = None
    report: DataFrame | None = None
    features: DataFrame | None = None

    def reconcile(self) -> DataFrame:
        """Count files, missing values, and records read, written and dropped for each split."""
        if self.report is None or self.features is None:
            raise ValueError("Reconciling needs both the report and the preprocessing")
        file_counts = (
            self.shards.headers().groupBy(SPLIT).agg(F.count("*").alias("n_files"))
        )
        input_counts = self.report.groupBy(SPLIT).agg(
            F.max("n_rows").alias("n_read"), F.sum("n_missing").alias("n_missing")
        )
        output_counts = self.features.groupBy(SPLIT).agg(
            F.count("*").alias("n_written")
        )
        return (
            file_counts.join(input_counts, SPLIT, "left")
            .join(output_counts, SPLIT, "left")
            .fillna(0)
            .withColumn("n_dropped", F.col("n_read") - F.col("n_written"))
        )


class _DeclaredSchemaReader:
    """Reads shards with the declared schema, parsing each shard and cleaning each text once."""

    def __init__(self, shards: Shards, settings: Settings, both_jobs: bool):
        self._settings = settings
        self._raw = shards.read().drop("file_name")
        self._cleaned = None
        if both_jobs:
            # The report only checks for missing values, so truncate raw text to empty strings.
            raw_cols = [
                F.left(c, F.lit(0)).alias(c) if c in TEXT_COLUMNS else c
                for c in RAW_COLUMNS
            ]
            self._cleaned = self._clean(self._raw.withColumn("raw", F.struct(raw_cols)))
            self._raw = self._cleaned.select(SPLIT, "raw.*")

    def report(self) -> DataFrame:
        return missing_report(self._raw, [SPLIT])

    def features(self, lookups: Lookups) -> DataFrame:
        cleaned = self._clean(self._raw) if self._cleaned is None else self._cleaned
        return select_features(prepare_cleaned(cleaned, lookups, self._settings))

    def _clean(self, records: DataFrame) -> DataFrame:
        return stage(clean_reviews(records, self._settings), "cleaned-reviews")


class _InferredSchemaReader:
    """Reads shards with an inferred schema. Schema inference and the report share one scan."""

    def __init__(self, shards: Shards, settings: Settings):
        self._shards, self._settings = shards, settings
        self._types = checkpoint(infer_shard_types(shards))

    def report(self) -> DataFrame:
        return inferred_missing_report(self._types)

    def features(self, lookups: Lookups) -> DataFrame:
        cleaned = clean_inferred_reviews(self._shards, self._types, self._settings)
        standard_cols = (SPLIT, "review_date", *FEATURE_COLUMNS, *RESERVED_NAMES)
        extra_cols = [name for name in cleaned.columns if name not in standard_cols]
        return select_features(
            prepare_cleaned(cleaned, lookups, self._settings), extra_cols
        )


def run_folder(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    *,
    report: bool = False,
    preprocess: bool = False,
    deliver_report: Callable[[DataFrame], object] | None = None,
    infer_schema: bool = False,
    multi_line: bool = False,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
    settings: Settings = DEFAULTS,
) -> FolderRunResult:
    """Run the requested jobs (missing-value report and/or preprocessing) on the same files.

    All inputs are validated before any work starts. The report is passed to ``deliver_report``
    before preprocessing begins, so it is available even if preprocessing fails. With the declared
    schema, each shard is parsed once regardless of which jobs run. With ``infer_schema``, both jobs
    cover every column in the files.
    """
    if not (report or preprocess):
        return FolderRunResult()
    if preprocess:
        _validate_output_path(spark, data_folder, output_folder)
    folder = DataFolder.open(spark, data_folder, routes)
    folder.require(*(ROLES if preprocess else SPLITS))
    shards = Shards.open(spark, folder.having(*SPLITS), multi_line)
    _log.info("Reading %d shards from %s", len(shards.files), data_folder)

    if infer_schema:
        reader = _InferredSchemaReader(shards, settings)
    else:
        reader = _DeclaredSchemaReader(
            shards, settings, both_jobs=report and preprocess
        )

    report_df = None
    if report:
        report_df = checkpoint(reader.report())
        if deliver_report is not None:
            deliver_report(report_df)
    if not preprocess:
        return FolderRunResult(shards, report_df)

    features = reader.features(Lookups.in_folder(spark, folder))
    _log.info("Statistics are fitted; writing features to %s", output_folder)
    write_split_csv(features, output_folder, expected=SPLITS)
    return FolderRunResult(
        shards, report_df, read_split_csv(spark, output_folder, features.schema)
    )


def report_missing_values(
    spark: SparkSession, data_folder: str, **options
) -> DataFrame:
    """Count missing values per column in each raw split. Options are passed to ``run_folder``."""
    return run_folder(spark, data_folder, report=True, **options).report


def preprocess_folder(
    spark: SparkSession, data_folder: str, output_folder: str, **options
) -> DataFrame:
    """Write each split's features as CSV, overwriting existing output, and return the written rows.

    Options are passed to ``run_folder``.
    """
    return run_folder(
        spark, data_folder, output_folder, preprocess=True, **options
    ).features


def quarantine_folder(
    spark: SparkSession, data_folder: str, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Validate each record and write it to ``accepted`` or ``quarantine`` under ``output_folder``.

    Both tables are overwritten and returned in that order.
    """
    accepted_path = f"{output_folder}/accepted"
    quarantine_path = f"{output_folder}/quarantine"
    for path in (accepted_path, quarantine_path):
        _validate_output_path(spark, data_folder, path)
    valid, invalid = validate_records(
        Shards.in_folder(spark, data_folder, all_splits=False)
    )
    return overwrite_table(valid, accepted_path, [SPLIT]), overwrite_table(
        invalid, quarantine_path
    )


def _validate_output_path(
    spark: SparkSession, data_folder: str, output_folder: str | None
) -> None:
    if not output_folder:
        raise ValueError("Preprocessing needs an output folder")
    data_uri, output_uri = [
        Storage(spark, path).qualified(path) for path in (data_folder, output_folder)
    ]
    if f"{data_uri}/".startswith(output_uri.rstrip("/") + "/"):
        raise ValueError(
            f"Replacing {output_folder} would destroy the data in {data_folder}"
        )
