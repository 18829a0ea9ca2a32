"""Queries that run each operator with its production settings, given ``(spark, data_dir)``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from seasonlake.llm import (
    capture_index,
    exact_dedup,
    line_dedup,
    mixing,
    packing,
    pii,
    pii_patterns,
    quality,
    search,
    simhash,
    token_counts,
    warc,
)
from seasonlake.llm.frames import null_safe_join
from seasonlake.session import scratch_folder

SEQUENCE_TOKENS, END_ID = 4096, 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

CRAWL_TIME = datetime(2025, 1, 1, tzinfo=UTC)
"""Fetch timestamp used for all archived pages, since the input has no timestamps."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its quantile within its language, and whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.train_and_classify(docs, labels)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, END_ID, SEQUENCE_TOKENS, by_word=True
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the newest document with the same text, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_duplicates(docs, fold_case=True, keep_largest=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_mix_targets(sizes)
    sampled_counts = mixing.count_sampled_tokens(
        sizes, mixing.build_mixture(sizes, targets)
    )
    report = null_safe_join(sampled_counts, targets, ["source"])
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute the target word count for each source."""
    weights = mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS)
    return mixing.compute_source_targets(sizes, weights, MIX_SCALE, MAX_EPOCHS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    docs = read_table(spark, data_dir, "documents")
    return pii.detect_pii(docs, pii.train(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.PII_TYPES
        ),
        sha2(format_spans(filter_spans(*pii_patterns.PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by quantised inner product."""
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 256))
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        search.is_valid_vector("embedding")
    )
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return search.top_k(search.build_index(vectors), queries, k=5, skip_own_id=True)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read the archives back, and return their merged capture index."""
    archive_dir = scratch_folder(spark, "archives")
    pages = read_table(spark, data_dir, "pages").withColumn(
        "fetched_at", lit(CRAWL_TIME)
    )
    warc.write_archives(pages, archive_dir, min_revisit_bytes=1000)
    index = capture_index.merge_captures(
        warc.read_records(spark, archive_dir, with_payloads=False)
    )
    return index.select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "shard", "line"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the chunks of lines that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_duplicate_chunks(docs)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by greedy word-piece matching on a public 32k vocabulary."""
    vocabulary = token_counts.load_sentencepiece_vocabulary(
        tokenizer_file("piece_bpe_32k.model")
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprints = simhash.compute_fingerprints(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.cluster_fingerprints(fingerprints, MAX_BIT_DISTANCE).withColumn(
        "fingerprint", fingerprint_hex
    )
