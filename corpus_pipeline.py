"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the ``documents`` schema. Every stage accepts null or empty text, null or
duplicate ids, extra columns and empty tables; see the underlying operator for details.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm import recipe
from reviewprep.llm.packing import pack_pieces
from reviewprep.llm.repeats import remove_repeats
from reviewprep.llm.simhash import drop_near_duplicates
from reviewprep.scratch import stage
from reviewprep.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the ``labels`` table.

    Null text is scored as empty. If the labeled documents do not cover both classes, the model
    cannot be trained and all documents are kept.
    """
    model = recipe.train_quality_model(docs, sf_dir)
    if not model.is_trained:
        return docs
    return docs.filter(model.score(F.col("text")) >= recipe.MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_LENGTH, recipe.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop fully duplicated documents, and recompute ``n_chars``.

    The first occurrence of a passage is kept. Null text stays null and keeps its original count.
    """
    deduped_df = remove_repeats(docs, recipe.MIN_REPEAT_BYTES)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id."""
    return recipe.plan_source_mix(docs).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into training sequences.

    Use ``reviewprep.llm.packing.assemble_sequences`` to combine them into one row per sequence.
    """
    packed_df = pack_pieces(recipe.tokenize_into_pieces(docs), recipe.SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and pack ``documents``, writing Parquet between the stages."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
