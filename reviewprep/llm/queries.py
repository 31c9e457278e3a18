"""Predefined queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Each takes a session and the directory of those Parquet tables, and uses the settings in ``recipe``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm import recipe
from reviewprep.llm.columns import utf8
from reviewprep.llm.encoders import Vocabulary
from reviewprep.llm.packing import pack_pieces
from reviewprep.llm.range_join import find_near_duplicate_vectors
from reviewprep.llm.recipe import read_corpus_table
from reviewprep.llm.repeats import bytes_outside, mark_repeats
from reviewprep.llm.simhash import find_near_duplicate_groups
from reviewprep.llm.token_counts import count_tokens
from reviewprep.llm.top_k import top_inner_products
from reviewprep.llm.url_filter import apply_url_rules, create_rules_table
from reviewprep.llm.web_archives import read_packages, resolve_revisits, write_packages
from reviewprep.operators.sizes import repartition_small_scan
from reviewprep.scratch import temporary_folder


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of what remains."""
    marked = mark_repeats(_read_texts(spark, table_dir), recipe.MIN_REPEAT_BYTES)
    n_bytes = F.length(utf8(F.col("text"))).cast("long")
    return marked.withColumn(
        "kept", bytes_outside(F.col("text"), F.col("repeats"))
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    counted = count_tokens(
        _read_texts(spark, table_dir), Vocabulary.read(recipe.TOKENIZER_FILE)
    )
    return counted.select(
        "doc_id",
        F.length(utf8(F.col("text"))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > recipe.SEQUENCE_LENGTH).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to ZIP packages, read them back, and return each page's record metadata."""
    pages = read_corpus_table(spark, table_dir, "pages")
    records = read_packages(write_packages(pages, temporary_folder(spark, "archives")))
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    with_sizes = with_sizes.drop("payload", "path", "offset", "date", "url")
    return resolve_revisits(with_sizes, ["payload_bytes", "payload_digest"]).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("refers_to_page_id").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = _read_texts(spark, table_dir)
    groups = find_near_duplicate_groups(
        documents, recipe.SHINGLE_LENGTH, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group within its label."""
    embeddings = read_corpus_table(spark, table_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, recipe.MIN_COSINE, label_column="label"
    )


def packed_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's sequence and offset."""
    return pack_pieces(
        recipe.tokenize_into_pieces(_read_texts(spark, table_dir)).drop("ids"),
        recipe.SEQUENCE_LENGTH,
    )


def mixed_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each document's sampled word count when sources are mixed to their target weights."""
    documents = read_corpus_table(spark, table_dir, "documents")
    return recipe.plan_source_mix(documents).report().drop("share")


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    pages = read_corpus_table(spark, table_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_table(spark, recipe.URL_RULES)).drop(
        "url"
    )


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    embeddings = read_corpus_table(spark, table_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    return top_inner_products(
        queries, embeddings, recipe.NEIGHBOURS, scale=recipe.QUANTISATION
    )


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    model = recipe.train_quality_model(
        read_corpus_table(spark, table_dir, "documents"), table_dir
    )
    scored = _read_texts(spark, table_dir).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def _read_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, table_dir, "documents")
    ).select("doc_id", "text")
