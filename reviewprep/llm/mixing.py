"""Sample sources to target weights with hash thresholds, using only built-in functions.

Each document gets a hash (``draw``). A source is repeated for as many full epochs as fit in its
target, and documents whose hash is below a threshold are included once more. The threshold is found
with histograms of size by hash prefix, where each level refines only the boundary bucket of the
previous one. Documents are never sorted or shuffled, so sources can be arbitrarily large. Hashes do
not depend on the budget, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import named, unique_column_name
from reviewprep.llm.columns import word_count
from reviewprep.operators.joins import JoinSide, join_statistics, join
from reviewprep.scratch import checkpoint, stage

_DRAW_BITS = 60
_BITS_PER_LEVEL = 10


def listed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. ``None`` matches the null source; unlisted sources get 0."""
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign the weights in ``pattern`` round-robin to sources sorted by name, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(pattern))[source_index % len(pattern)]


@dataclass(frozen=True)
class Mix:
    """A sampling plan with each document's number of copies per budget. See ``plan_mix``."""

    shares: tuple[float, ...]
    measured: DataFrame
    thresholds: DataFrame
    origin: Column
    draw: Column

    def report(self) -> DataFrame:
        """Return one row per document and budget.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` (the source's target
        size), ``taken`` (size times copies), ``copies``, ``source`` and ``share`` (the budget).
        """
        copies = _num_copies(F.col("draw"), F.col("epochs"), F.col("threshold"))
        return join_statistics(self.measured, self.thresholds, ["origin"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "origin.source",
            "share",
        )

    def take(self, documents: DataFrame, share: float | None = None) -> DataFrame:
        """Resample ``documents`` for the budget ``share``, which defaults to the largest."""
        share = max(self.shares) if share is None else share
        if share not in self.shares:
            raise ValueError(
                f"The mix was planned for the shares {self.shares}, not {share}"
            )
        rules = self.thresholds.filter(F.col("share") == share)
        rules = rules.select("origin", "epochs", "threshold")
        key_col, epochs_col, threshold_col, copy_col = (
            unique_column_name(documents, name) for name in [*rules.columns, "copy"]
        )
        keyed = documents.withColumn(key_col, self.origin)
        joined = join_statistics(
            keyed, rules.toDF(key_col, epochs_col, threshold_col), [key_col]
        )
        copies = _num_copies(self.draw, F.col(epochs_col), F.col(threshold_col)).cast(
            "int"
        )
        repeated = joined.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), copies))
        )
        return repeated.drop(key_col, epochs_col, threshold_col, copy_col)


def plan_mix(
    documents: DataFrame,
    weight: Column,
    shares: Sequence[float] = (1.0,),
    max_repeats: int = 1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    size_column: str | None = None,
    seed: int = 0,
) -> Mix:
    """Plan one mix for each budget in ``shares``, given as fractions of the corpus size.

    ``weight`` is an expression over a table with one row per ``source`` and its ``source_size``.
    Only that table is processed in a single task.

    Each budget is allocated by weight, with every source capped at ``max_repeats`` epochs and the
    excess redistributed to the others. A source's sampled size is within half a document of its
    target. Sizes are word counts unless ``size_column`` provides another measure, such as tokens.

    Null is treated as a regular source. Null texts and null or negative sizes count as zero, and
    sources with zero size or weight are excluded. Rows with the same id and text have the same hash
    and are sampled as one large document; null ids are allowed. The result does not depend on
    partitioning, and internal columns cannot collide with those of ``documents``.
    """
    shares = tuple(sorted({float(share) for share in shares}))
    if not shares or shares[0] < 0 or max_repeats < 1:
        raise ValueError(
            "Give at least one share, none negative, and max_repeats of 1 or more"
        )
    doc_id = named(id_column)
    text = named(text_column)
    size = F.greatest(named(size_column), F.lit(0)) if size_column else word_count(text)
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(named(source_column).alias("source"))
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id, text), 64 - _DRAW_BITS
    )
    doc_sizes = documents.select(doc_id, source_key, size.cast("long"), doc_hash)
    doc_sizes = stage(doc_sizes.toDF("doc_id", "origin", "size", "draw"), "sizes")

    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = checkpoint(_compute_targets(source_sizes, weight, shares, max_repeats))
    thresholds = targets.join(
        _compute_thresholds(doc_sizes, targets), ["origin", "share"], "left"
    )
    return Mix(
        shares, doc_sizes, thresholds.fillna({"threshold": 0}), source_key, doc_hash
    )


def _num_copies(doc_hash: Column, epochs: Column, threshold: Column) -> Column:
    return epochs + (doc_hash < threshold).cast("long")


def _compute_targets(
    source_sizes: DataFrame, weight: Column, shares: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` per ``share``, as full ``epochs`` plus a remainder ``need``.

    Uses water-filling: a target is the weight times a common level, limited by the source's cap.
    Sources saturate in order of cap-to-weight ratio. Assuming that any prefix of that order is
    saturated gives a lower bound on the level, and the correct prefix gives the maximum.
    """
    source_weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    weighted = (
        source_sizes.withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("share", F.explode(F.lit(list(shares))))
    )
    by_share = Window.partitionBy("share")
    saturation_order = by_share.orderBy(
        F.try_divide(cap, source_weight).asc_nulls_last(), "origin"
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.col("share") * F.sum("source_size").over(by_share)
    level = F.try_divide(
        budget - F.zeroifnull(F.sum(cap).over(preceding)),
        F.sum(source_weight).over(by_share)
        - F.zeroifnull(F.sum(source_weight).over(preceding)),
    )
    target = F.least(
        cap.cast("double"), source_weight * F.zeroifnull(F.max("level").over(by_share))
    )
    epochs = F.expr("cast(round(target) AS long) div greatest(source_size, 1)")
    return (
        weighted.withColumn("level", F.when(source_weight > 0, level))
        .select("origin", "share", "source_size", target.alias("target"))
        .withColumn("epochs", epochs)
        .withColumn(
            "need", F.round("target").cast("long") - epochs * F.col("source_size")
        )
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each positive ``need``, find the hash ``threshold`` whose sampled size is closest."""
    remainder = F.col("need")
    size = F.col("size")
    size_before = F.col("before")
    active = targets.filter(remainder > 0).select(
        "origin", "share", "need", F.lit(0).alias("prefix")
    )
    bucket_window = Window.partitionBy("origin", "share").orderBy("bucket")
    resolved = [active.select("origin", "share", remainder.alias("threshold")).limit(0)]
    for remaining_bits in range(_DRAW_BITS, 0, -_BITS_PER_LEVEL):
        active_side = JoinSide.computed(active)
        if active_side.is_empty:
            break
        with_prefix = doc_sizes.withColumn(
            "prefix", F.shiftright("draw", remaining_bits)
        )
        histogram = (
            join(with_prefix, active_side, ["origin", "prefix"])
            .withColumn(
                "bucket", F.shiftright("draw", remaining_bits - _BITS_PER_LEVEL)
            )
            .groupBy("origin", "share", "need", "bucket")
            .agg(
                F.sum(size).alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("before", F.sum(size).over(bucket_window) - size)
        )
        boundary = histogram.filter(
            (size_before <= remainder) & (remainder < size_before + size)
        )
        boundary = checkpoint(boundary.withColumn("need", remainder - size_before))
        has_single_hash = F.col("low") == F.col("high")
        threshold = (F.col("low") + (2 * remainder >= size).cast("long")).alias(
            "threshold"
        )
        resolved.append(
            boundary.filter(has_single_hash).select("origin", "share", threshold)
        )
        active = boundary.filter(~has_single_hash).select(
            "origin", "share", "need", F.col("bucket").alias("prefix")
        )
    return reduce(DataFrame.union, resolved)
