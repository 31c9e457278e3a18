"""Tables and production settings shared by the predefined queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm.encoders import Vocabulary
from reviewprep.llm.mixing import Mix, plan_mix, cyclic_weights
from reviewprep.llm.packing import split_into_pieces
from reviewprep.llm.quality import QualityModel, fit_quality_model
from reviewprep.storage import escape_glob_path

MIN_QUALITY = 0.7
SHINGLE_LENGTH, MAX_BIT_DISTANCE = 3, 3
MIN_REPEAT_BYTES = 100
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0
MIN_COSINE = 0.93
NEIGHBOURS, QUERY_EVERY, QUANTISATION = 5, 50, 256
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(escape_glob_path(f"{table_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(documents: DataFrame, table_dir: str) -> QualityModel:
    """Train a model to predict ``labels.quality``, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, table_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def plan_source_mix(documents: DataFrame) -> Mix:
    """Plan the production source mix for the documents, measured in words."""
    return plan_mix(documents, cyclic_weights(SOURCE_WEIGHTS), [MIX_SHARE], MAX_REPEATS)


def tokenize_into_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit the sequence length, adding a checksum to each."""
    pieces = split_into_pieces(
        documents, Vocabulary.read(TOKENIZER_FILE), SEQUENCE_LENGTH, END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
