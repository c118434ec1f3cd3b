from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm.decontamination import find_overlaps
from tablesync.llm.simhash import near_duplicate_groups
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, collect_rows


def test_output_is_filtered_deduplicated_resampled_and_sharded(spark, sample):
    result_df = corpus_pipeline.run(spark, data_dir("sf0.01"))
    docs_df = sample("documents")
    distinct_df = result_df.drop("shard").distinct()
    assert result_df.columns == [*docs_df.columns, "shard"]
    assert (
        distinct_df.exceptAll(docs_df).isEmpty()
        and result_df.count() > distinct_df.count() > docs_df.count() / 2
    )
    assert distinct_df.join(sample("labels").filter("quality = 0"), "doc_id").isEmpty()
    assert near_duplicate_groups(distinct_df).filter("NOT representative").isEmpty()
    assert find_overlaps(distinct_df, sample("benchmark")).occurrences.isEmpty()

    def compute_english_fraction(df) -> float:
        return df.agg(
            F.sum(F.when(F.col("lang") == "en", F.col("n_chars"))) / F.sum("n_chars")
        ).first()[0]

    assert (
        compute_english_fraction(result_df)
        == pytest.approx(0.5, abs=0.04)
        != compute_english_fraction(docs_df)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_edge_case_values_and_conflicting_columns(
    spark, odd_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(odd_docs)
    result_df, empty_result_df = (
        stage(spark, df, data_dir("sf0.001")).drop("shard")
        for df in (docs_df, docs_df.limit(0))
    )
    assert result_df.dtypes == empty_result_df.dtypes == docs_df.dtypes
    assert set() < set(collect_rows(result_df)) <= set(collect_rows(docs_df))
    assert empty_result_df.isEmpty()
