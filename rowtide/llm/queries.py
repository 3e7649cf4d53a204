"""Queries that run each operator, with its production settings, on the corpus in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality,
toxic), `benchmark.parquet` (item_id, text) and `embeddings.parquet` (vec_id, embedding). Every query returns
narrow rows for all documents or vectors, with digests in place of texts and ids, so that two runs can be
compared cheaply.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (
    byte_bpe,
    decontamination,
    jaccard,
    language_model,
    merkle,
    mixing,
    personal_data,
    quality,
    sanitisation,
    secret_scan,
    substring_dedup,
    token_files,
    toxicity,
    whitening,
)
from rowtide.llm.word_encoder import load_word_encoder
from rowtide.plans.checkpoints import materialize, new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)
# Embeddings are converted to fixed point before whitening so that sums are exact: floor(x * steps) + offset.
FIXED_POINT_STEPS = 1024
FIXED_POINT_OFFSET = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on 6/7 of the corpus. Null ids go to the training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train(docs.where(~is_held_out))
    return (
        language_model.score(docs, model)
        .withColumns(
            {
                "held_out": is_held_out,
                "train_tokens": F.lit(model.token_count).cast("bigint"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials and random-looking tokens in each text."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.bootstrap_samples(docs))
    return _summarize_spans(secret_scan.find_secrets(docs, model), secret_scan.PATTERNS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100 bytes or more from each text, and summarise the result."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data (PII) in each text, along with terms that would disclose it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _summarize_spans(
        sanitisation.sanitise(docs, sanitisation.measure_disclosure(docs)),
        personal_data.PATTERNS,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text overlaps with the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text to byte-level BPE tokens, then decode them again."""
    vocabulary = byte_bpe.Vocabulary.read(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    encoded_df = byte_bpe.encode(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        packed=True,
        round_trip=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def token_stream_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as a compressed token stream, then read it back and summarise each document."""
    path = output or new_scratch_path(spark, "tokens")
    encoder = load_word_encoder(
        spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, encoder, END_OF_DOCUMENT_ID
    )
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.8 on five-word shingles."""
    matrix = jaccard.incidence(read_table(spark, data_dir, "documents"))
    return jaccard.find_components(matrix).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the texts to keep, using rules calibrated to reject at most 5% of good documents per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    signals_df = materialize(quality.compute_quality_signals(docs).drop("text"))
    flagged_df = quality.apply_thresholds(
        signals_df, quality.calibrate(signals_df, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected toxicity severity of each text with a model trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "severity", "grade", "toxic"
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Report the words sampled from each text for a corpus-sized mixture with at most three epochs per source."""
    docs = materialize(
        mixing.add_word_counts(read_table(spark, data_dir, "documents")).select(
            "doc_id", "source", "size"
        )
    )
    mixture = mixing.plan_mixture(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        max_epochs=3,
        seed=seed,
    )
    return mixing.allocate_copies(docs, mixture).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid vector onto the top eight principal components, and add fit diagnostics.

    `deviation` is the squared distance from the mean, times n squared. It is exact, or null if it overflows
    64 bits. A value too large for a 64-bit fixed-point number is treated as infinite.
    """
    fixed_point = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(
            F.abs(x) < 2.0**52, F.floor(x * FIXED_POINT_STEPS) + FIXED_POINT_OFFSET
        ),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", fixed_point.alias("embedding")
    )
    model = whitening.fit(vectors, components=8)
    whitened_df = materialize(
        whitening.whiten(vectors, model).dropna(subset="whitened")
    )

    exploded_df = whitened_df.select(
        F.posexplode("embedding").alias("dimension", "entry")
    )
    sums = [
        total
        for _, total in sorted(
            exploded_df.groupBy("dimension").agg(F.try_sum("entry")).collect()
        )
    ]
    count = F.lit(model.count).cast("bigint")
    scaled_diffs = F.zip_with(
        "embedding",
        F.lit(sums).cast("array<bigint>"),
        lambda x, total: F.try_subtract(F.try_multiply(count, x), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    components_df = whitened_df.withColumn("deviation", deviation).select(
        "*", F.posexplode("whitened").alias("axis", "value")
    )
    return components_df.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "axis").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one Merkle tree per language, and verify each document's inclusion proof.

    To exercise tamper detection, 1/7 of the proofs are verified against a leaf whose `n_chars` is incremented by one.
    """

    def hash_leaf(n_chars: Column) -> Column:
        return merkle.leaf_hash("doc_id", "source", "lang", n_chars, "text")

    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", "text"
    )
    is_tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = docs.withColumn(
        "tampered",
        F.when(is_tampered, hash_leaf(F.col("n_chars").cast("decimal(20,0)") + 1)),
    )
    proofs = merkle.build_manifest(docs, hash_leaf(F.col("n_chars"))).proofs()
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step.before, step.after)), ""
    )
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.root_from_proof(F.coalesce("tampered", "leaf"), "proof").alias(
            "folded_root"
        ),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _summarize_spans(findings_df: DataFrame, patterns: Collection[str]) -> DataFrame:
    """Return span counts per pattern, a digest of the pattern spans, and a list of all spans including the model's."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in patterns),
        F.sha2(format_spans(filter_spans(*patterns)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
