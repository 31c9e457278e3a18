"""Find and remove substrings that occur earlier in the corpus, using suffix sorting.

Tasks parse their documents into phrases (see ``phrases``), which Spark shuffles into buckets by
their closing trigger so that equal windows are co-located. Each bucket then combines the suffix
arrays of its dictionary and its parse (see ``suffix_order``). Hashes are used only for
partitioning; every repeat is found by exact byte comparison.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import named, unique_column_name
from reviewprep.llm.arrays import to_binary_column, to_byte_buffer
from reviewprep.llm.columns import document_key, utf8
from reviewprep.llm.phrases import Parsing, Phrases, Spans, hash_rows
from reviewprep.llm.suffix_order import find_repeated_windows
from reviewprep.scratch import with_deterministic_order, stage

_SPANS_SCHEMA = "doc long, variant long, start long, stop long"
# A row with a null context is a span already identified as a duplicate before the shuffle.
_BUCKETED_PHRASES_SCHEMA = f"{_SPANS_SCHEMA}, cut long, context binary, bucket long"

# Bucket load is estimated by sampling the phrases whose hash is divisible by this number.
_SKETCH_RATE = 64
# Hot triggers are stored as their hash modulo this number, which caps the list at 32 MiB.
_HOT_TRIGGER_SLOTS = 1 << 23
_MIN_BUCKET_SIZE = 1024
# Tasks deduplicate phrases in batches of this size before the shuffle.
_PHRASES_PER_BATCH = 100_000


def mark_repeats(
    documents: DataFrame,
    min_length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "repeats",
    passes: int = 3,
    bucket_size: int = 32_768,
) -> DataFrame:
    """Add a column with the maximal repeated byte ranges ``(start, stop)`` of each text.

    A byte is a repeat if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs
    earlier: in a document with a smaller integer id, or at a lower offset in the same document.
    Occurrences may overlap, but never cross document boundaries.

    Sorting shuffles about three times the size of the text. It is split into ``passes`` passes,
    each with its own scan, so that only one pass's shuffle data is on disk at a time. A task sorts
    about ``bucket_size`` phrases at once. Neither setting affects the result.

    Null and short texts get an empty list. Null ids sort last. Rows with the same id and text are
    treated as one document and get the same ranges; other rows sharing an id are ordered by text
    hash. All rows and columns are preserved, but an existing ``output_column`` is overwritten.
    """
    if min_length < 2 or passes < 1 or bucket_size < 1:
        raise ValueError(
            "min_length must be at least 2, and passes and bucket_size at least 1"
        )
    key = document_key(named(id_column), named(text_column))
    texts = documents.select(*key.values(), utf8(named(text_column))).toDF(*key, "text")
    # Which duplicates a task drops before the shuffle depends on its row order.
    texts = with_deterministic_order(texts, "texts")
    layout = _plan_layout(texts, Parsing.for_depth(min_length), passes, bucket_size)
    spans_by_pass = [
        stage(_find_repeated_spans(texts, layout, pass_index), "repeats")
        for pass_index in range(passes)
    ]
    doc_spans = stage(
        _merge_spans_per_document(reduce(DataFrame.union, spans_by_pass)),
        "repeat-lists",
    )

    doc_column, variant_column, spans_column = (
        unique_column_name(documents, f"_{name}") for name in doc_spans.columns
    )
    return (
        documents.withColumns({doc_column: key["doc"], variant_column: key["variant"]})
        .join(
            doc_spans.toDF(doc_column, variant_column, spans_column),
            [doc_column, variant_column],
            "left",
        )
        .withColumn(output_column, F.coalesce(spans_column, F.array()))
        .drop(doc_column, variant_column, spans_column)
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the byte ranges found by ``mark_repeats`` from each text.

    A partially repeated character is removed entirely, so texts remain valid UTF-8. Documents
    that consist only of repeats are dropped; null and empty texts are left unchanged.
    """
    spans_column = unique_column_name(documents, "repeats")
    marked = mark_repeats(
        documents,
        min_length,
        id_column=id_column,
        text_column=text_column,
        output_column=spans_column,
    )
    text = named(text_column)
    has_repeats = F.size(spans_column) > 0
    remaining_text = bytes_outside(
        text, F.col(spans_column), whole_characters=True
    ).cast("string")
    deduplicated = marked.withColumn(
        text_column, F.when(has_repeats, remaining_text).otherwise(text)
    )
    return deduplicated.filter(~has_repeats | (text != "")).drop(spans_column)


def bytes_outside(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the UTF-8 bytes of ``text`` that are not covered by the sorted ``spans``."""

    def remove_spans(data: bytes, offsets: list[int]) -> bytes:
        parts = (
            data[start:stop]
            for start, stop in zip([0, *offsets[1::2]], [*offsets[::2], None])
        )
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        results = [
            remove_spans(data.as_py() or b"", row_offsets.as_py())
            for data, row_offsets in zip(texts, offsets)
        ]
        return pa.array(results, pa.binary())

    has_spans = F.size(spans) > 0
    offsets = F.flatten(F.transform(spans, lambda span: F.array(span.start, span.stop)))
    # Texts without spans stay in the JVM. The UDF is marked nondeterministic so that a filter on
    # the result does not evaluate it again.
    remaining_bytes = remove_spans_udf.asNondeterministic()(
        F.when(has_spans, utf8(text)), offsets
    )
    return F.when(has_spans, remaining_bytes).otherwise(utf8(text))


@dataclass(frozen=True)
class _BucketLayout:
    """Partitioning scheme that assigns each window to a pass and a bucket."""

    parsing: Parsing
    passes: int
    buckets: int
    bucket_size: int
    crowded_slots: Broadcast

    def of_pass(self, phrases: Phrases, pass_index: int) -> Iterator[Phrases]:
        """Yield the phrases of one pass, splitting those with a hot trigger into single windows."""
        triggers = self.parsing.trigger_hashes(phrases)
        in_pass = triggers % self.passes == pass_index
        is_hot = self._is_crowded(triggers)
        yield phrases.take(in_pass & ~is_hot)
        if (in_pass & is_hot).any():
            yield self.parsing.single_windows(phrases.take(in_pass & is_hot))

    def bucket_of(self, phrases: Phrases) -> np.ndarray:
        keys = self.parsing.trigger_hashes(phrases)
        is_hot = self._is_crowded(keys)
        keys[is_hot] = hash_rows(phrases.context[is_hot])
        return keys // self.passes % self.buckets

    def _is_crowded(self, triggers: np.ndarray) -> np.ndarray:
        hot_slots = self.crowded_slots.value
        slots = (triggers % _HOT_TRIGGER_SLOTS).astype(np.int32)
        return np.searchsorted(hot_slots, slots, "right") > np.searchsorted(
            hot_slots, slots
        )


def _plan_layout(
    texts: DataFrame, parsing: Parsing, passes: int, bucket_size: int
) -> _BucketLayout:
    """Size the buckets and detect hot triggers, whose distinct phrases do not fit in one bucket.

    Hot triggers come from lines shared by many documents. Exact duplicates do not cause skew,
    because tasks drop them both before and after the shuffle.
    """

    def sample_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = (phrases for batch in batches for phrases in parsing.parse(batch))
        sampled = (
            part.take(hash_rows(part.context) % _SKETCH_RATE == 0) for part in parsed
        )
        for part in _rebatch_phrases(sampled, _PHRASES_PER_BATCH):
            columns = [parsing.trigger_hashes(part), hash_rows(part.context)]
            yield pa.record_batch(columns, ["trigger", "phrase"])

    spark = texts.sparkSession
    sample = texts.mapInArrow(sample_phrases, "trigger long, phrase long")
    estimated_load = (F.count_distinct("phrase") * _SKETCH_RATE).alias("load")
    trigger_loads = stage(
        sample.groupBy("trigger").agg(estimated_load), "trigger-loads"
    )
    load_per_pass = (trigger_loads.agg(F.sum("load")).first()[0] or 1) / passes
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_size = min(
        bucket_size, max(_MIN_BUCKET_SIZE, load_per_pass / (4 * n_partitions))
    )
    slot = (F.col("trigger") % _HOT_TRIGGER_SLOTS).cast("int")
    hot_triggers = (
        trigger_loads.filter(F.col("load") > target_size)
        .groupBy(slot)
        .sum("load")
        .toArrow()
    )
    hot_slots, hot_loads = (column.to_numpy() for column in hot_triggers.columns)
    # A phrase with a hot trigger expands to up to ``depth`` windows, possibly all in one pass.
    n_windows = parsing.depth * max(hot_loads.sum() / passes, hot_loads.max(initial=0))
    n_buckets = math.ceil(
        max(load_per_pass / target_size, (load_per_pass + n_windows) / bucket_size)
    )
    broadcast_slots = spark.sparkContext.broadcast(np.sort(hot_slots))
    return _BucketLayout(parsing, passes, n_buckets, bucket_size, broadcast_slots)


def _find_repeated_spans(
    texts: DataFrame, layout: _BucketLayout, pass_index: int
) -> DataFrame:
    """Return the repeated byte ranges among the windows of one pass."""
    parsing = layout.parsing
    bucket_size = layout.bucket_size

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = (phrases for batch in batches for phrases in parsing.parse(batch))
        pass_phrases = (
            part for phrases in parsed for part in layout.of_pass(phrases, pass_index)
        )
        for phrases in _rebatch_phrases(pass_phrases, _PHRASES_PER_BATCH):
            phrases, duplicates = phrases.without_copies()
            serialized = phrases._replace(context=to_binary_column(phrases.context))
            yield pa.record_batch(
                serialized._asdict() | {"bucket": layout.bucket_of(phrases)}
            )
            extra_columns = {
                "cut": duplicates.stop,
                "context": pa.nulls(len(duplicates.doc), pa.binary()),
                "bucket": (duplicates.variant ^ duplicates.doc) % layout.buckets,
            }
            yield pa.record_batch(duplicates._asdict() | extra_columns)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_limit = [], 2 * bucket_size
        for batch in batches:
            yield batch.filter(batch["context"].is_null()).select(Spans._fields)
            buffer.append(_batch_to_phrases(batch.drop_null(), parsing))
            if sum(part.size for part in buffer) > buffer_limit:
                phrases, duplicates = Phrases.concat(buffer).without_copies()
                buffer, buffer_limit = [phrases], max(buffer_limit, 2 * phrases.size)
                yield pa.record_batch(duplicates._asdict())
        phrases, duplicates = Phrases.concat(buffer).without_copies()
        yield pa.record_batch(duplicates._asdict())
        yield pa.record_batch(find_repeated_windows(phrases, parsing.depth)._asdict())

    return (
        texts.mapInArrow(assign_buckets, _BUCKETED_PHRASES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sort_bucket, _SPANS_SCHEMA)
    )


def _batch_to_phrases(batch: pa.RecordBatch, parsing: Parsing) -> Phrases:
    numeric_columns = [batch[name].to_numpy() for name in Phrases._fields[:-1]]
    return Phrases(
        *numeric_columns, to_byte_buffer(batch["context"])[0].reshape(-1, parsing.width)
    )


def _rebatch_phrases(batches: Iterable[Phrases], batch_size: int) -> Iterator[Phrases]:
    """Coalesce small batches into batches of about ``batch_size`` phrases."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += batch.size
        if count >= batch_size:
            combined = Phrases.concat(buffer)
            buffer = []
            count = 0
            yield combined
    if count:
        yield Phrases.concat(buffer)


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` into one sorted list per document."""
    doc_window = Window.partitionBy("doc", "variant").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("opens").over(doc_window)
    return (
        spans.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", run_id)
        .groupBy("doc", "variant", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc", "variant")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
