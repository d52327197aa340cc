from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from loadloom.llm import queries
from loadloom.llm.decontamination import find_contamination
from loadloom.llm.language_model import score_documents
from loadloom.llm.licences import scan_licences
from loadloom.llm.simhash import find_near_duplicate_groups
from loadloom.llm.token_counts import count_tokens
from loadloom.sources.tables import load_table, write_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    read_table_rows,
    with_clashing_columns,
)
from tests.llm.test_sanitisation import reference_identifier_spans
from tests.support import lose_executors_before_each_action, collect_dicts

PARAMETRIZE_STAGES = pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))


def test_each_stage_transforms_previous_stage_output(spark, data_dir, monkeypatch):
    outputs = []

    def write_table_spy(df, location):
        outputs.append(write_table(df, location))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    mixed = collect_dicts(corpus_pipeline.run(spark, data_dir))
    raw_df = load_table(spark, data_dir, "documents")
    benchmark_df = load_table(spark, data_dir, "benchmark")
    assert [df.dtypes for df in outputs[:-1]] == [raw_df.dtypes] * 4
    high_quality, deduplicated, decontaminated, sanitised = map(by_id, outputs[:-1])

    assert (
        high_quality.keys()
        == by_id(queries.quality_scores(spark, data_dir).filter("predicted = 1")).keys()
    )
    assert (
        deduplicated.keys()
        == {
            row["component_id"]
            for row in collect_dicts(find_near_duplicate_groups(outputs[0]))
        }
        < high_quality.keys()
    )

    contaminated = by_id(
        find_contamination(outputs[1], benchmark_df).filter("n_hit > 0")
    )
    assert {
        doc_id
        for doc_id, row in deduplicated.items()
        if decontaminated.get(doc_id) != row
    } == contaminated.keys()
    assert (
        contaminated
        and not find_contamination(outputs[2], benchmark_df).filter("n_hit > 0").count()
    )

    pii_doc_ids = {
        doc_id
        for doc_id, row in decontaminated.items()
        if reference_identifier_spans(row["text"] or "")
    }
    assert {
        doc_id for doc_id, row in decontaminated.items() if sanitised[doc_id] != row
    } == pii_doc_ids
    assert pii_doc_ids and not any(
        reference_identifier_spans(row["text"] or "") for row in sanitised.values()
    )

    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    assert all(
        row == sanitised[row["doc_id"]] | {"copy_no": row["copy_no"]} for row in mixed
    )


def test_output_is_unchanged_by_repeated_executor_loss(spark, data_dir, monkeypatch):
    baseline = collect_dicts(corpus_pipeline.run(spark, data_dir), "doc_id", "copy_no")
    lose_executors_before_each_action(spark, monkeypatch)
    assert (
        collect_dicts(corpus_pipeline.run(spark, data_dir), "doc_id", "copy_no")
        == baseline
    )


@PARAMETRIZE_STAGES
def test_stage_preserves_clean_documents_and_extra_columns_with_edge_case_rows(
    spark, data_dir, name
):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    clean_text = next(
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    )
    texts = [clean_text, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = [1, None, *range(2, 8), None, *range(2, 8)]
    nulls = [None] * len(texts)
    docs = with_clashing_columns(
        make_documents(
            spark, texts, doc_id=ids, source=nulls, lang=nulls, n_chars=nulls
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert collect_dicts(docs.filter("doc_id = 1"))[0] in collect_dicts(
        result_df.drop("_copy_no")
    )


def test_operators_tolerate_invalid_utf8(spark, data_dir):
    # The malformed text is synthetic test data.
    docs = make_documents(spark, ["the ? and a@b.org"]).withColumn(
        "text", expr("replace(text, '?', string(X'FFC3'))")
    )
    outputs = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    for result_df in (
        *outputs,
        count_tokens(docs),
        scan_licences(docs),
        score_documents(docs, lit(False)),
    ):
        result_df.write.format("noop").mode("append").save()
    assert collect_dicts(outputs[3])[0]["text"] == "the \ufffd\ufffd and [EMAIL]"


@PARAMETRIZE_STAGES
def test_stage_handles_empty_input(spark, data_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents(spark, []), data_dir
        ).collect()
        == []
    )
