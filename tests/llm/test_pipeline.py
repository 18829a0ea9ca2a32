"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from seasonlake.llm.queries import read_table
from seasonlake.session import truncate_lineage
from tests.llm.support import with_conflicting_columns
from tests.support import collect_row_counts, get_source_data_dir


def test_each_stage_processes_previous_stage_output(spark, frame):
    data_dir = get_source_data_dir("sf0.001")
    corpus = read_table(spark, data_dir, "documents")
    high_quality_df = corpus.join(
        read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    clean_text = "\n".join(
        row.text
        for row in high_quality_df.filter("lang = 'en'").orderBy("doc_id").take(20)
    )
    injected_rows = [
        *[(1000, clean_text, "en", None, None)] * 2,
        (1001, clean_text, "en", "src1", 0),
        (1002, f"{clean_text} the end.", "en", "src1", 0),
        (1003, "### $$$ &&& " * 50, "en", "src1", 0),
        (1004, None, None, None, None),
        (None, "", "en", "src1", 0),
    ]
    docs = with_conflicting_columns(
        corpus.union(frame(corpus.schema.toDDL(), *injected_rows))
    )

    *filters, (_, mix), (_, pack) = corpus_pipeline.STAGES
    retained_ids_by_stage = []
    for _, stage in filters:
        filtered_df = truncate_lineage(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes and collect_row_counts(
            filtered_df
        ) < collect_row_counts(docs)
        retained_ids_by_stage.append(
            sorted(row.doc_id for row in filtered_df.filter("doc_id >= 1000").collect())
        )
        docs = filtered_df
    assert retained_ids_by_stage == [[1000, 1000, 1001, 1002], [1000, 1002], [1000]]

    mixed_df = truncate_lineage(mix(spark, docs, data_dir))
    assert (
        mixed_df.dtypes == docs.dtypes
        and collect_row_counts(mixed_df).keys() <= collect_row_counts(docs).keys()
    )
    assert set(collect_row_counts(mixed_df).values()) == {1, 2}
    pieces = pack(spark, mixed_df, data_dir).collect()
    assert Counter(
        (row.doc_id,) for row in pieces if row.piece == 0
    ) == collect_row_counts(mixed_df, "doc_id")


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "labels"):
        table = read_table(spark, get_source_data_dir("sf0.001"), name)
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in result.columns and result.isEmpty()
