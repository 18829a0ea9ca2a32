"""Mix sources to target weights using a low-discrepancy schedule. Uses only Spark SQL.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into fixed-size blocks. The mixture is a sequence of slots. Slot ``i`` maps the ``i``-th van der
Corput point to a source through the cumulative weights, and a source's ``k``-th slot holds its
``k``-th block. Any contiguous range of the mixture therefore approximates the target proportions.

Null texts have size 0 and are never sampled. A null source is treated as a regular source. Duplicate
rows and rows with a null id count as separate documents. Empty input gives an empty mixture, and extra
columns are ignored. The mixture depends on the seed, not on how the input is partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from seasonlake.llm.frames import (
    null_safe_join,
    pack_rows,
    get_partition_bits,
    add_running_total,
    unpack_rows,
)
from seasonlake.llm.workers import text_or_empty
from seasonlake.session import truncate_lineage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return a unique ``row_id`` with each row's ``doc_id``, ``source`` and ``size`` (in words by default)."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
    return truncate_lineage(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            coalesce(size, lit(0)).cast("bigint").alias("size"),
        )
    )


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights`` in name order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in weights]), source_idx % len(weights))
    return sizes.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source``. Sources without a weight get a target of 0.

    A budget of ``scale`` times the corpus size is allocated by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)

    # Water-filling: assume all sources that saturate before this one are capped, and allocate the rest.
    # Each estimate is a lower bound on the true allocation per unit of weight, and the largest is exact.
    saturation_window = Window.orderBy(try_divide(cap, weight), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(scale) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    estimates = sources.withColumn(
        "guess", try_divide(remaining_budget, remaining_weight)
    )
    target = least(cap, weight * F.max("guess").over(full_window))
    return truncate_lineage(
        estimates.select("source", "source_size", target.alias("target"))
    )


def build_mixture(
    sizes: DataFrame, targets: DataFrame, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the mixture as spans whose lengths sum to each source's target, rounded down.

    A span takes ``length`` tokens from ``start`` of a document (``row_id``, ``doc_id``, ``source``)
    in its ``epoch`` and places them at ``offset`` in ``slot``. Slots are consumed in ascending order,
    and their numbering has gaps. Only the last block of a source can be partial.
    """
    quotas = targets.withColumn("quota", floor("target")).filter("quota > 0")
    blocks = _split_into_blocks(sizes, quotas, block_size, seed)
    return null_safe_join(
        blocks, schedule_blocks(quotas, block_size), ["source", "block"]
    ).drop("block")


def schedule_blocks(quotas: DataFrame, block_size: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of every ``source`` that has a token ``quota``.

    The first ``2 ** bits`` van der Corput points hit each of ``2 ** bits`` equal cells of the unit
    interval once. Each source is assigned one cell per block, so it gets exactly the slots it needs.
    """
    cell_counts = quotas.selectExpr(
        "source", f"(quota + {block_size - 1}) div {block_size} AS cells"
    )
    n_sources, n_cells = cell_counts.agg(count("*"), F.sum("cells")).first()
    bits = (n_cells or 1).bit_length()

    # Bucket cells into coarse stripes to turn the range lookup on cumulative weights into an equi-join.
    stripe_shift = max(bits - max(n_sources.bit_length(), 10), 0)
    running_window = Window.orderBy(asc_nulls_last("source"))
    cell_ranges = cell_counts.withColumn(
        "last", F.sum("cells").over(running_window) - 1
    ).selectExpr("source", "last - cells + 1 AS first", "last")
    stripes = sequence(
        shiftright("first", stripe_shift), shiftright("last", stripe_shift)
    )
    points = quotas.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), _van_der_corput(col("id"), bits).alias("cell")
    )
    assigned_slots = (
        points.withColumn("stripe", shiftright("cell", stripe_shift))
        .join(cell_ranges.withColumn("stripe", explode(stripes)), "stripe")
        .filter("cell BETWEEN first AND last")
        .select("source", "slot")
    )
    partition_key = shiftright(
        "slot", max(bits - get_partition_bits(quotas.sparkSession), 0)
    )
    ranked = add_running_total(
        assigned_slots, ["source"], ["slot"], partition_key, lit(1)
    )
    return ranked.withColumnRenamed("before", "block")


def count_sampled_tokens(sizes: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``taken`` to ``sizes``: the number of tokens ``spans`` sample from each row, including repeats."""
    sampled_counts = spans.groupBy("row_id").agg(F.sum("length").alias("taken"))
    return sizes.join(sampled_counts, "row_id", "left").fillna(0, "taken")


def resample_documents(
    docs: DataFrame, sizes: DataFrame, spans: DataFrame
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as it is sampled in ``spans``.

    Texts are never truncated, so the document at a source's quota boundary counts if at least half of
    it is sampled. Rows with the same id and source all use their average repeat count.
    """
    copies = (
        F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")
    )
    copy_counts = (
        count_sampled_tokens(sizes, spans).groupBy("doc_id", "source").agg(copies)
    )
    rows = pack_rows(docs).withColumn("source", col("row.source").cast("string"))
    sampled_rows = null_safe_join(
        rows, truncate_lineage(copy_counts.filter("copies > 0")), ["doc_id", "source"]
    )
    return unpack_rows(sampled_rows.select("row", explode(sequence(lit(1), "copies"))))


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents, up to its quota, into spans numbered by ``block``."""
    doc_epochs = (
        null_safe_join(sizes.filter("size > 0"), quotas, ["source"])
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id", "size"))
    )
    partition_key = shiftright("lot", 64 - get_partition_bits(sizes.sparkSession))
    doc_ranges = (
        add_running_total(
            doc_epochs,
            ["source", "epoch"],
            ["lot", "row_id"],
            partition_key,
            col("size"),
        )
        .selectExpr(
            "*",
            "epoch * source_size + before AS begin",
            "least(begin + size, quota) AS stop",
        )
        .filter("begin < quota")
    )
    blocks = expr(
        f"explode(sequence(begin div {block_size}, (stop - 1) div {block_size}))"
    )
    block_begin = col("block") * block_size
    span_begin = greatest("begin", block_begin)
    return doc_ranges.withColumn("block", blocks).select(
        "row_id",
        "doc_id",
        "source",
        "epoch",
        "block",
        (span_begin - col("begin")).alias("start"),
        (least("stop", block_begin + block_size) - span_begin).alias("length"),
        (span_begin - block_begin).alias("offset"),
    )


def _van_der_corput(index: Column, bits: int) -> Column:
    """Return the ``index``-th van der Corput point scaled by ``2 ** bits``, i.e. the bit-reversed index."""
    digits = (
        bit_get(index, lit(position)).cast("bigint")
        for position in reversed(range(bits))
    )
    return sum(shiftleft(digit, position) for position, digit in enumerate(digits))
