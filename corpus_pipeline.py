"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with their
columns unchanged. See each operator for its handling of nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.llm import exact_dedup, mixing, quality, queries, simhash
from seasonlake.session import truncate_lineage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty texts and those rejected by a language model trained on documents labelled good."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return quality.drop_rejected(docs, quality.train_and_classify(docs, labels))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the smallest id."""
    return exact_dedup.drop_duplicates(docs, fold_case=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return simhash.drop_near_copies(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source meets its target."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.resample_documents(
        docs, sizes, mixing.build_mixture(sizes, queries.compute_mix_targets(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including those of repeated rows, a position in a sequence."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet to truncate lineage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = truncate_lineage(stage(spark, docs, sf_dir))
    return docs
