"""Helpers for building small inputs and comparing results."""

import datetime
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reviewprep import schemas
from reviewprep.sources.lookups import Lookups


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a small DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def review(**overrides: object) -> dict:
    """Return a valid synthetic review from the train split, with the given column overrides."""
    return {
        "_c0": 1,
        "product_id": "A",
        "product_parent": 10,
        "product_title": "Lamp",
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Good",
        "review_body": "Works well",
        "review_date": datetime.date(2023, 1, 1),
        "marketplace_id": 1,
        "product_category_id": 1,
        "helpful": True,
        "split": "train",
        "loaded_at": datetime.datetime(2023, 1, 2, 3, 0),
    } | overrides


CATEGORIES = [(0, "Books"), (1, "Lamps"), (3, None), (6, ""), (28, "Pens")]
MARKETPLACES = [(0, None), (1, "North"), (2, "South"), (3, ""), (4, " ")]


def write_tables(
    output_dir: Path, reviews: Iterable[Mapping], details: Iterable[Mapping] = ()
) -> str:
    """Write the reviews, details and both lookup tables as Parquet and return the directory."""
    for name, schema, rows in [
        ("reviews", schemas.DELIVERED_REVIEW, reviews),
        ("review_details", schemas.REVIEW_DETAILS, details),
        ("categories", schemas.LOOKUP, CATEGORIES),
        ("marketplaces", schemas.LOOKUP, MARKETPLACES),
    ]:
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def make_reviews_df(spark: SparkSession, reviews: Iterable[Mapping]) -> DataFrame:
    return frame(spark, schemas.DELIVERED_REVIEW, reviews)


def small_lookups(spark: SparkSession) -> Lookups:
    return Lookups.of(
        *[frame(spark, schemas.LOOKUP, rows) for rows in (CATEGORIES, MARKETPLACES)]
    )


def read_rows(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(table_dir) / f"{name}.parquet").to_pylist()


def run_sql(sql: str, table_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in ``table_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(table_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, counting duplicates; floats may differ by ``tolerance``."""
    actual, expected = [
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    ]
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"got {row!r:.1000}, expected {expected_row!r:.1000}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, table_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB reference query."""
    actual = result.toArrow()
    expected = run_sql(sql, table_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(v) else round(v, 7) for v in row if isinstance(v, float)
    ]
    return non_floats, [value is None for value in row], floats


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
