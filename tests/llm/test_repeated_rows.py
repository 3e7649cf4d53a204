from pyspark.sql import functions as F

from rowtide.llm import jaccard, language_model, substring_dedup, token_files
from rowtide.llm.blocks import DocumentBlocks
from rowtide.llm.byte_bpe import Vocabulary
from rowtide.llm.repeated_rows import expand_duplicates
from rowtide.plans import joins
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import to_multiset, frame, settings

BLOCK_BYTES = 8_000
DISTINCT_ROWS = [
    (1, generate_text(1, 200)),
    (2, apply_random_edits(generate_text(1, 200), 0, 1)),
    (3, generate_text(3, 90)),
    (4, generate_text(4, 90)),
    (None, None),
]
COPY_COUNTS = {1: 1, 2: 300, 3: 101, 4: 1, None: 700}
ROWS = [
    row
    for copy_index in range(700)
    for row in DISTINCT_ROWS
    if copy_index < COPY_COUNTS[row[0]]
]


def repeated(df):
    return to_multiset(
        tuple(row) for row in df.collect() for _ in range(COPY_COUNTS[row.doc_id])
    )


def test_blocks_collapse_duplicates_to_at_most_two_rows(spark):
    block_rows_df = DocumentBlocks.deal(documents(spark, ROWS), BLOCK_BYTES).rows
    assert to_multiset(block_rows_df.groupBy("doc_id").count()) == to_multiset(
        (doc_id, min(copies, 2)) for doc_id, copies in COPY_COUNTS.items()
    )


def test_expand_duplicates_spreads_rows_across_partitions(spark):
    counts = [(None, 90_001), (1, 1), (2, 2), (3, 3), (4, 16)]
    expanded_df = expand_duplicates(
        frame(spark, counts, "doc_id bigint, copies bigint")
    )
    assert to_multiset(expanded_df.groupBy("doc_id").count()) == to_multiset(counts)
    assert (
        expanded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20_000
    )


def test_duplicate_rows_get_same_language_model_score(spark):
    model = language_model.train(documents(spark, DISTINCT_ROWS))
    actual_df, distinct_df = (
        language_model.score(documents(spark, rows), model, BLOCK_BYTES).select(
            "doc_id", "n_known", "score"
        )
        for rows in (ROWS, DISTINCT_ROWS)
    )
    assert to_multiset(actual_df) == repeated(distinct_df)


def test_duplicate_rows_have_same_substrings_removed(spark):
    actual_df, distinct_df = (
        substring_dedup.remove_duplicate_substrings(
            documents(spark, rows), block_bytes=BLOCK_BYTES
        ).select("doc_id", F.hex("kept"))
        for rows in (ROWS, DISTINCT_ROWS)
    )
    assert to_multiset(actual_df) == repeated(distinct_df)


def test_duplicate_rows_and_near_duplicates_share_a_component(spark):
    components_df = jaccard.find_components(
        jaccard.incidence(documents(spark, ROWS), block_bytes=BLOCK_BYTES)
    )
    expected = [
        (1, 1, 301, 1),
        (2, 1, 301, 300),
        (3, 3, 101, 101),
        (4, 4, 1, 1),
        (None, None, 1, 700),
    ]
    assert to_multiset(
        components_df.groupBy("doc_id", "component_id", "component_size").count()
    ) == to_multiset(expected)


def test_duplicate_rows_are_dropped_with_broadcast_disabled(
    spark, split_groups, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs = documents(spark, ROWS)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.groupBy("doc_id").count()) == to_multiset(
        [(1, 1), (3, 1), (4, 1), (None, 700)]
    )


def test_write_tokens_spreads_duplicate_rows_across_tasks(spark, tmp_path):
    docs = spark.range(400, numPartitions=4).select(
        F.lit(7).alias("doc_id"), F.lit("abc").alias("text")
    )
    encoder = Vocabulary({bytes([value]): value for value in range(256)}).encode
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_tokens(docs, str(tmp_path), encoder, end_id=256)
    assert spark.read.parquet(f"{tmp_path}/parts").count() == 4
    offsets_df = token_files.read_tokens(spark, str(tmp_path)).select("start")
    assert to_multiset(offsets_df) == to_multiset((4 * i,) for i in range(400))
