from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowtide.llm.queries import BYTE_VOCABULARY, resolve_tokenizer_path
from rowtide.llm.token_files import read_tokens
from rowtide.plans.checkpoints import materialize, new_scratch_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    COLLIDING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import frame, local

# The toxic term, benchmark item, email address and token are synthetic test data.
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 300)]
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 60)} grxlk") for doc_id in range(300, 340)
]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[0][1]),
    (401, apply_random_edits(CLEAN_ROWS[1][1], 0, 1)),
]
CONTAMINATED_ROW = (402, f"{generate_text(402, 40)} {generate_text(900, 12)}")
PII_ROW = (403, "Write to ann@example.com today, token: MadeUpForTheTest")


def write_inputs(spark, input_dir, rows):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[:30]
    ]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": frame(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": frame(
            spark, [(1, generate_text(900, 20))], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{input_dir}/{name}.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = write_inputs(
        spark,
        input_dir,
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            PII_ROW,
            *EDGE_CASE_ROWS,
        ],
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, input_dir))
    return stage_outputs


def test_each_stage_drops_only_expected_documents(after):
    id_counts = [
        Counter(row.doc_id for row in docs.select("doc_id").collect())
        for docs in after.values()
    ]
    expected_drops = [
        [doc_id for doc_id, _ in TOXIC_ROWS],
        [400, 401, 5, 7, None, 2**62],
        [402],
        [],
        [],
    ]
    assert all(
        input_ids == output_ids + Counter(dropped_ids)
        for input_ids, output_ids, dropped_ids in zip(
            id_counts, id_counts[1:], expected_drops
        )
    )


def test_filter_stages_preserve_schema_and_passthrough_columns(after):
    *filtered_dfs, _ = after.values()
    assert all(docs.dtypes == after["input"].dtypes for docs in filtered_dfs)
    assert filtered_dfs[-1].select(COLLIDING_COLUMN_NAMES).distinct().collect() == [
        tuple(COLLIDING_COLUMN_NAMES)
    ]


def test_only_pii_and_credentials_are_redacted_and_tokens_round_trip(after):
    changed_df = (
        after["personal_data"]
        .exceptAll(after["decontamination"])
        .select("doc_id", "text", "n_chars")
    )
    # A long run of the letter "a" also matches the hexadecimal pattern.
    assert sorted(changed_df.collect()) == [
        (11, "[HEX]", 5),
        (403, "Write to [EMAIL] today, [ASSIGN]", 32),
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in after["tokenisation"].collect()
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_checkpoints(
    spark, tmp_path
):
    write_inputs(spark, tmp_path, [])
    scratch_dir = local(new_scratch_path(spark, "probe")).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and not result.collect()
    assert set(scratch_dir.rglob("*.parquet")) == existing_files.union(
        map(local, result.inputFiles())
    )


def test_readme_example_writes_clean_documents(spark, tmp_path):
    namespace = {
        "docs": documents(
            spark, [*CLEAN_ROWS[:5], *DUPLICATE_ROWS, CONTAMINATED_ROW, PII_ROW]
        ).withColumn("lang", F.lit("xx")),
        "labels": frame(spark, [], "doc_id bigint, quality int"),
        "benchmark": frame(
            spark, [(1, generate_text(900, 20))], "item_id bigint, text string"
        ),
        "rank_file": resolve_tokenizer_path(BYTE_VOCABULARY),
        "output": str(tmp_path),
    }
    exec(
        (files("rowtide.llm") / "README.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0],
        namespace,
    )
    assert [
        row.doc_id
        for row in read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    ] == [*range(100, 105)]
