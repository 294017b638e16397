from __future__ import annotations

from string import ascii_letters

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelreport.llm.queries import DOCUMENT_COLUMNS
from reelreport.session import create_small_df
from reelreport.sources.scratch import materialize, new_scratch_path
from tests.llm import brute_force
from tests.llm.samples import (
    BENCHMARK_ROWS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)


def write_input_tables(spark, rows):
    input_dir = new_scratch_path(spark, "tables")
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = create_small_df(spark, BENCHMARK_ROWS, "item_id long, text string")
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return input_dir


def every_stage_takes_effect_on_odd_rows(spark):
    input_dir = write_input_tables(spark, EDGE_CASE_ROWS)
    stage_outputs = []
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    conflicting_columns = (
        "rejected",
        "representative",
        "n_removed",
        "contaminated",
        "taken",
        "epoch",
        "doc",
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        docs_df = docs_df.withColumns(
            dict.fromkeys(conflicting_columns, F.lit("theirs"))
        )
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        stage_outputs.append(docs_df.orderBy("doc_id", "source").collect())
    lang_filtered, deduplicated, spans_removed, decontaminated, mixed = stage_outputs

    def get_doc_ids(rows):
        no_language_ids = (6, 7, 9)
        return [row.doc_id for row in rows if row.doc_id not in no_language_ids]

    longest_doc_id = 2**63 - 1
    assert get_doc_ids(lang_filtered) == [None, -5, 1, 1, 1, 8, 10, longest_doc_id]
    assert get_doc_ids(deduplicated) == [-5, 1, 1, 8, 10, longest_doc_id]
    assert get_doc_ids(spans_removed) == [-5, 1, 1, 10, longest_doc_id]
    assert get_doc_ids(decontaminated) == [-5, 1, 10, longest_doc_id]
    assert (decontaminated[1].text, decontaminated[1].n_chars) == (
        f"{generate_text(60, 1)} ",
        len(generate_text(60, 1)) + 1,
    )
    assert all(row.taken == len(brute_force.split(row.text)) for row in mixed)
    assert sum(row.taken for row in mixed) == sum(
        len(brute_force.split(row.text)) for row in decontaminated
    )
    assert sorted(row.epoch for row in mixed if row.doc_id == 10) == [0, 1, 2]


def no_documents_give_an_empty_mix(spark):
    mix_df = corpus_pipeline.run(spark, write_input_tables(spark, []))
    assert mix_df.columns == [*DOCUMENT_COLUMNS, "epoch", "taken"] and mix_df.isEmpty()


def later_filters_keep_null_and_empty_texts(spark):
    blank_rows = [(None,) * 5, (None,) * 5, (1, "", None, None, 0)]
    input_dir = write_input_tables(spark, [])
    docs_df = create_small_df(spark, blank_rows, DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert (
            stage(spark, docs_df, input_dir).orderBy("doc_id").collect() == blank_rows
        )
    assert corpus_pipeline.mix_to_weights(spark, docs_df, input_dir).isEmpty()


def run_span_removal(spark, texts):
    """Return each text after repeated-span removal, or None if the stage drops the document."""
    rows = [(n, text, None, None, len(text)) for n, text in enumerate(texts)]
    result_df = corpus_pipeline.cut_repeated_strings(
        spark, create_small_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    return [rows_by_id[n].text if n in rows_by_id else None for n in range(len(texts))]


def passages_of_over_fifty_words_go_however_few_bytes_they_take(spark):
    # All texts are synthetic.
    min_passage = " ".join(ascii_letters[:51])
    fifty_words = " ".join(f"ñ{n}" for n in range(50))
    left, right = (" ".join(f"{side}{n}" for n in range(30)) for side in "lr")
    expected_by_input = {
        f"é1 {min_passage} 1é": "é1  1é",
        f"{min_passage} 2": " 2",
        "3 " + min_passage.replace(" ", "\n"): "3 ",
        f"{min_passage}\n": None,
    }
    too_short = [
        f"4 {fifty_words} 4",
        f"5 {fifty_words} 5",
        f"{left} {right}",
        f"{left} 6",
        f"7 {right}",
    ]
    assert run_span_removal(spark, [*expected_by_input, *too_short]) == [
        *expected_by_input.values(),
        *too_short,
    ]


def a_long_string_and_a_passage_that_overlap_both_go(spark):
    # All texts are synthetic.
    head = " ".join(ascii_letters[:25])
    tail = " ".join(ascii_letters[25:51])
    long_word = "".join(map(str, range(100, 190)))
    texts = [
        f"1 {head} {tail} {long_word}é1",
        f"2 {head} {tail} 2",
        f"3{tail} {long_word}ñ3",
    ]
    assert run_span_removal(spark, texts) == ["1 1", "2  2", "33"]


CASES = [
    every_stage_takes_effect_on_odd_rows,
    no_documents_give_an_empty_mix,
    later_filters_keep_null_and_empty_texts,
    passages_of_over_fifty_words_go_however_few_bytes_they_take,
    a_long_string_and_a_passage_that_overlap_both_go,
]


@pytest.mark.parametrize("case", CASES)
def test_pipeline(side_by_side, case):
    side_by_side[case].result()
