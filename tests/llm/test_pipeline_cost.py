"""Scalability tests for the pipeline stages when many documents share content."""

from __future__ import annotations

import corpus_pipeline
from reelreport.session import create_small_df
from tests.events import PlanMetrics, event_log
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, collect_sorted_by_id, generate_text


def test_join_output_stays_linear_when_removing_shared_boilerplate(spark, tmp_path):
    # All texts are synthetic.
    boilerplate = generate_text(42, "notice", "north")
    texts = [
        f"{generate_text(9, n, 'north')} {boilerplate} {generate_text(9, ~n, 'north')}"
        for n in range(3500)
    ]
    rows = [(n, text, None, None, len(text)) for n, text in enumerate(texts)]
    with event_log(spark, tmp_path):
        result_df = corpus_pipeline.cut_repeated_strings(
            spark, create_small_df(spark, rows, DOCUMENT_SCHEMA), ""
        )
        actual = [text for (text,) in collect_sorted_by_id(result_df, "text")]
    spans = brute_force.find_repeated_spans(texts, corpus_pipeline.MIN_DUPLICATE_BYTES)
    assert actual == [
        text[:start] + text[end:] for text, [(start, end)] in zip(texts, spans)
    ]
    assert (
        0
        < PlanMetrics(tmp_path).overall("number of output rows", "Join")
        < 25 * len(texts)
    )
