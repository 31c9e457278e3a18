"""Impute a column with group modes, alternating between two grouping keys until convergence.

Once a group has been processed, its values are either all non-null or all null. After the first two
steps, a group can therefore only receive values imputed in the previous step: this is a
breadth-first search with groups as nodes and null rows as edges. Each step only processes counts
for the key pairs that are still null or were just filled. The full table is joined once, at the end.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.operators.frequencies import N_ROWS, mode_of
from reviewprep.operators.joins import JoinSide, join_statistics, join
from reviewprep.scratch import IterationStager, stage, temporary_folder
from reviewprep.session import session_settings
from reviewprep.storage import escape_glob_path

_log = logging.getLogger(__name__)

_KEYS = ("_first", "_second")
_VALUE = "_value"
_STEP = "_step"

# Once the remaining key pairs fit in one task, steps need no shuffle and one job can run several.
_GAPS_PER_TASK = 200_000
_MOST_STEPS_PER_JOB = 16

# Multi-step jobs have long plans and few rows, so these optimisations cost more than they save.
_LONG_PLAN = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def fill_until_stable(
    df: DataFrame, column: str, first_key: str, second_key: str, iteration_col: str
) -> DataFrame:
    """Fill nulls with the mode per ``first_key``, then per ``second_key``, until convergence.

    Each step computes modes from the values present at its start, including earlier fills. Ties go
    to the lowest value, and null keys form no group. The new ``iteration_col`` column holds 0 for
    original values, the iteration number for imputed values, and null for values still missing.
    """
    keys = [named(first_key).alias(_KEYS[0]), named(second_key).alias(_KEYS[1])]
    counts = df.groupBy(*keys, named(column).alias(_VALUE)).agg(
        F.count("*").alias(N_ROWS)
    )
    cells = stage(counts, "cells")
    # Struct fields are compared null-safely, so rows with one null key still match in the join.
    fills = _fill_cells(cells).select(F.struct(*_KEYS).alias("_cell"), _VALUE, _STEP)
    value = named(column)
    iteration = F.when(value.isNotNull(), 0).otherwise(
        F.ceil(F.col(_STEP) / 2).cast("int")
    )
    return (
        join_statistics(
            df.withColumn("_cell", F.struct(*keys)), fills, ["_cell"], value.isNull()
        )
        .withColumns(
            {column: F.coalesce(value, F.col(_VALUE)), iteration_col: iteration}
        )
        .drop("_cell", _VALUE, _STEP)
    )


def _fill_cells(cells: DataFrame) -> DataFrame:
    """Return the imputed value for each fillable key pair and the step that produced it."""
    first_key, second_key = _KEYS
    observed = cells.filter(F.isnotnull(_VALUE))
    pending = cells.filter(F.isnull(_VALUE))
    pending = pending.withColumn(_STEP, F.lit(None).cast("int"))
    pending = _fill_step_with_join(pending, _compute_key_modes(cells, first_key), 1)
    pending = _fill_step_with_join(
        pending,
        _compute_key_modes(observed.unionByName(pending.drop(_STEP)), second_key),
        2,
    )

    spark = cells.sparkSession
    stager = IterationStager("gaps")
    filled_path = f"{temporary_folder(spark, 'fills')}/table"
    saved_step = 0
    step = 2
    while True:
        with session_settings(spark, _LONG_PLAN if step - saved_step > 2 else {}):
            pending = stager.stage(pending)
        pending.filter(F.col(_STEP) > saved_step).write.parquet(
            filled_path, mode="append"
        )
        pending = pending.filter(F.isnull(_STEP) | (F.col(_STEP) == step))
        n_cells, n_newly_filled = pending.agg(F.count("*"), F.count(_STEP)).first()
        _log.info(
            "After step %d, %d pairs of keys still have gaps",
            step,
            n_cells - n_newly_filled,
        )
        if n_newly_filled in (0, n_cells):
            return spark.read.schema(pending.schema).parquet(
                escape_glob_path(filled_path)
            )
        saved_step = step
        if n_cells > _GAPS_PER_TASK:
            step += 1
            pending = _fill_step_with_join(
                pending, _compute_key_modes(pending, _key_for_step(step)), step
            )
        else:
            step += min(step, _MOST_STEPS_PER_JOB)
            pending = reduce(
                _fill_step_with_window,
                range(saved_step + 1, step + 1),
                pending.coalesce(1),
            )


def _compute_key_modes(cells: DataFrame, key: str) -> JoinSide:
    """Compute ``_mode`` for each non-null ``key`` that has both null and non-null values."""
    modes = (
        cells.filter(F.isnotnull(key))
        .groupBy(key, _VALUE)
        .agg(F.sum(N_ROWS).alias(N_ROWS))
        .groupBy(key)
        .agg(F.when(F.bool_or(F.isnull(_VALUE)), mode_of(_VALUE)).alias("_mode"))
    )
    return JoinSide.computed(modes.filter(F.isnotnull("_mode")))


def _fill_step_with_join(cells: DataFrame, modes: JoinSide, step: int) -> DataFrame:
    with_modes = join(cells, modes, [_key_for_step(step)], "left")
    return _apply_fill(with_modes, "_mode", f"if(_mode IS NULL, NULL, {step})")


def _fill_step_with_window(cells: DataFrame, step: int) -> DataFrame:
    """Run the equivalent of ``_compute_key_modes`` and ``_fill_step_with_join`` using windows.

    Windows can be chained without duplicating their input in the plan. The step number is derived
    from the source rows' step rather than a literal, so all jobs reuse the same compiled code.
    """
    key = _key_for_step(step)
    frequency = f"sum({N_ROWS}) OVER (PARTITION BY {key}, {_VALUE})"
    sort_key = f"if({key} IS NULL OR {_VALUE} IS NULL, NULL, struct(-_votes, {_VALUE}, {_STEP}))"
    mode = f"(min({sort_key}) OVER (PARTITION BY {key}))"
    with_counts = cells.selectExpr("*", f"{frequency} AS _votes")
    return _apply_fill(with_counts, f"{mode}.{_VALUE}", f"{mode}.{_STEP} + 1")


def _apply_fill(cells: DataFrame, value: str, step: str) -> DataFrame:
    """Fill nulls from the given expressions. SQL strings keep hundreds of steps cheap to build."""
    value = f"coalesce({_VALUE}, {value}) {_VALUE}"
    step = f"coalesce({_STEP}, {step}) {_STEP}"
    return cells.selectExpr(*_KEYS, value, N_ROWS, step)


def _key_for_step(step: int) -> str:
    return _KEYS[(step - 1) % 2]
