"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, mask personal data and tokenise.

Each stage takes the session, the previous stage's output and the data directory, which contains the `labels`
and `benchmark` tables. All stages but the last preserve the input columns, regardless of their names. Null and
empty texts and null ids pass through every stage, duplicate rows that contain words are dropped, and empty
input produces empty output. Each text is processed in full by a single task, regardless of its length.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import HadoopDirectory
from rowtide.llm import (
    byte_bpe,
    decontamination,
    jaccard,
    sanitisation,
    secret_scan,
    toxicity,
)
from rowtide.llm.documents import text_bytes
from rowtide.llm.queries import BYTE_VOCABULARY, read_table, resolve_tokenizer_path
from rowtide.plans.checkpoints import checkpoint_scope, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it classifies as toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_input_row(
        toxicity.score_toxicity(_pack_input_row(docs), model).where(~F.col("toxic"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    flagged_df = decontamination.find_contamination(
        _pack_input_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_input_row(flagged_df.where(~F.col("contaminated")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data, credentials and the terms that disclose them, and update `n_chars`."""
    policy = sanitisation.SanitisationPolicy(patterns=secret_scan.PATTERNS)
    sanitised_df = sanitisation.sanitise(
        _pack_input_row(docs), sanitisation.measure_disclosure(docs, policy), policy
    )
    column_updates = {"text": F.col("sanitised")}
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(
            F.col("given.n_chars")
        )
    return _unpack_input_row(sanitised_df, **column_updates)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`, which is true if the ids decode back to the text.

    Input columns with the same names are overwritten.
    """
    vocabulary = byte_bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_VOCABULARY))
    encoded_df = byte_bpe.encode(_pack_input_row(docs), vocabulary, round_trip=True)
    token_columns = {"token_ids": F.col("token_ids"), "n_tokens": F.col("n_tokens")}
    return _unpack_input_row(
        encoded_df, **token_columns, round_trip=F.col("decoded") == text_bytes()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage and reading it back.

    A stage's input and intermediate tables are deleted once its output is written, so only the final output remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "corpus"))
    with ExitStack() as cleanup_stack:
        for name, stage in STAGES:
            with cleanup_stack.pop_all(), checkpoint_scope(spark):
                is_last = name == STAGES[-1][0]
                output_dir = (
                    scratch_dir.location
                    if is_last
                    else cleanup_stack.enter_context(scratch_dir.temporary_subfolder())
                )
                stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
                docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _pack_input_row(docs: DataFrame) -> DataFrame:
    """Pack the input row into the `given` struct so that operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


def _unpack_input_row(rows: DataFrame, **column_updates: Column) -> DataFrame:
    """Expand the `given` struct back into columns, adding or replacing those in `column_updates`."""
    input_row = F.col("given")
    for name, value in column_updates.items():
        input_row = input_row.withField(name, value)
    return rows.select(input_row.alias("given")).select("given.*")
