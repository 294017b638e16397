"""Five-stage pipeline that builds a training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full
output and ``sf_dir`` is the input table directory. All but the last return only the ``documents``
columns. Rows with null or duplicate ids are processed normally, texts are not truncated on read,
and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.llm.decontamination import find_contamination
from reelreport.llm.languages import identify_languages, train_dictionaries
from reelreport.llm.mixing import mix_sources, build_cyclic_weights, explode_epochs
from reelreport.llm.near_duplicates import group_near_duplicates
from reelreport.llm.queries import DOCUMENT_COLUMNS, SOURCE_WEIGHTS, read_corpus_table
from reelreport.llm.repeats import remove_repeats
from reelreport.llm.words import WORD_PATTERN
from reelreport.session import build_session
from reelreport.sources.scratch import new_scratch_path, temporary_scratch

# A repeated substring that meets either threshold is too long to be a chance match.
MIN_DUPLICATE_BYTES = 300
MIN_DUPLICATE_WORDS = 51


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    The language dictionaries are trained on the documents' own labels. A null ``lang`` is excluded
    from training and stays null.
    """
    classified = identify_languages(docs, train_dictionaries(docs))
    return classified.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words are all kept."""
    return (
        group_near_duplicates(docs).filter("representative").select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings that meet the byte or word threshold.

    Modified texts get an updated ``n_chars`` and are dropped if no words remain. Null, empty and
    short texts are unchanged.
    """
    is_cut = F.col("is_cut")
    n_chars = F.when(is_cut, F.length("kept_text")).otherwise(F.col("n_chars"))
    return (
        remove_repeats(docs, MIN_DUPLICATE_BYTES, MIN_DUPLICATE_WORDS)
        .filter(~is_cut | F.col("kept_text").rlike(WORD_PATTERN))
        .withColumns({"text": F.col("kept_text"), "n_chars": n_chars})
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    flagged = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document and ``epoch``, with its word count in ``taken``.

    The text that exhausts a source's budget is truncated. Null and empty texts are never selected.
    """
    mix = explode_epochs(mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)))
    mix = mix.withColumn("n_chars", F.length("text").cast("long"))
    return mix.select(*DOCUMENT_COLUMNS, "epoch", "taken")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared scratch directory.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
