"""Quality classification by perplexity under a language model trained on high-quality text.

Perplexities are not comparable across languages, so each document is ranked within its own
language, and each language has its own cutoff quantile.

Blank text, including empty or null, has no perplexity and is rejected. A null language is treated
as its own language. Rows with the same id (including null) are scored as one document. Tied
perplexities get the same verdict. Empty input produces an empty result. Extra columns are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from seasonlake.llm import kneser_ney
from seasonlake.llm.frames import null_safe_join, semi_join_ids, anti_join_ids
from seasonlake.session import truncate_lineage

BINS_PER_NAT = 256
"""Resolution of the log-perplexity histogram used to compute quantiles over all documents."""

FALSE_REJECTION_COST = 3
"""Cost of rejecting a good document relative to keeping a bad one, used when choosing a cutoff."""


def select_training_docs(
    docs: DataFrame, labels: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Select all documents with ``quality`` 1 for training, without truncating them.

    For a quick trial run, set ``max_bytes`` to take a sample of approximately that size.
    """
    ids = _resolve_labels(labels).filter("good").select("doc_id")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    if max_bytes is not None:
        sizes = null_safe_join(
            texts.select("doc_id", octet_length("text").alias("size")), ids, ["doc_id"]
        )
        ids = ids.filter(
            _uniform_hash("training")
            < max_bytes / (sizes.agg(F.sum("size")).first()[0] or 1)
        )
    return semi_join_ids(texts, truncate_lineage(ids))


def classify(
    docs: DataFrame,
    model: kneser_ney.LanguageModel,
    labels: DataFrame,
    cutoffs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``quantile``, ``cutoff`` and ``kept`` per row.

    ``quantile`` is the fraction of same-language documents with a lower perplexity. A document is
    kept if its quantile is below the language's ``cutoff``. Unless overridden in ``cutoffs``, this
    is the highest quantile that minimises misclassification cost over all ``labels``, so a language
    with no negative labels keeps everything. Training documents are scored without their own
    n-grams (leave-one-out), so no labels need to be held out.
    """
    rows = docs.select(col("doc_id").cast("bigint"), col("lang").cast("string"))
    perplexities = kneser_ney.compute_perplexities(docs, model, leave_out=True)
    scored = truncate_lineage(null_safe_join(rows, perplexities, ["doc_id"], "left"))
    binned = scored.withColumn("bin", floor(log("perplexity") * BINS_PER_NAT))
    quantiles = _compute_quantiles_and_cutoffs(
        null_safe_join(binned, _resolve_labels(labels), ["doc_id"], "left")
    )
    cutoff = col("cutoff")
    for lang, override in (cutoffs or {}).items():
        cutoff = when(col("lang") == lang, float(override)).otherwise(cutoff)
    return null_safe_join(binned, quantiles, ["lang", "bin"], "left").select(
        "doc_id",
        "lang",
        "perplexity",
        "quantile",
        cutoff.alias("cutoff"),
        coalesce(col("quantile") < cutoff, lit(False)).alias("kept"),
    )


def train_and_classify(
    docs: DataFrame,
    labels: DataFrame,
    vocabulary_size: int = kneser_ney.VOCABULARY_SIZE,
    max_bytes: int | None = None,
) -> DataFrame:
    """Train a model on the output of :func:`select_training_docs`, then :func:`classify` ``docs``.

    All training documents are used unless ``max_bytes`` is set. The vocabulary holds the
    ``vocabulary_size`` most frequent tokens, whose ids must fit in 16 bits. Out-of-vocabulary
    tokens are scored by their case and length.
    """
    model = kneser_ney.train(
        select_training_docs(docs, labels, max_bytes), vocabulary_size=vocabulary_size
    )
    return classify(docs, model, labels)


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``docs`` without the ids that :func:`classify` rejected."""
    return anti_join_ids(
        docs, truncate_lineage(verdicts.filter("NOT kept").select("doc_id"))
    )


def _compute_quantiles_and_cutoffs(df: DataFrame) -> DataFrame:
    """Compute the ``quantile`` of each ``lang`` and ``bin``, and the language's optimal ``cutoff``."""
    label_weight = when(~col("good"), -1).when(col("good"), FALSE_REJECTION_COST)
    bins = (
        df.filter("bin IS NOT NULL")
        .groupBy("lang", "bin")
        .agg(count("*").alias("n"), F.sum(label_weight.otherwise(0)).alias("worth"))
    )
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy("bin")
    cumulative_count = F.sum("n").over(cumulative_window)
    total = F.sum("n").over(lang_window)
    best = F.max(struct("gain", "reach")).over(lang_window)
    return bins.select(
        "lang",
        "bin",
        ((cumulative_count - col("n")) / total).alias("quantile"),
        (cumulative_count / total).alias("reach"),
        F.sum("worth").over(cumulative_window).alias("gain"),
    ).select(
        "lang",
        "bin",
        "quantile",
        when(best.gain >= 0, best.reach).otherwise(0.0).alias("cutoff"),
    )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return a ``good`` flag per ``doc_id``. Nulls are ignored; negative labels take precedence."""
    is_good = (F.min(col("quality").cast("int")) > 0).alias("good")
    return labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(is_good)


def _uniform_hash(salt: str) -> Column:
    """Hash ``doc_id`` and ``salt`` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(salt), "doc_id"), 11) / float(1 << 53)
