from collections import Counter

import numpy as np
import pytest

from rowtide.llm.blocks import KeyLookupResult, DocumentBlocks
from rowtide.plans.checkpoints import materialize
from tests.support import to_multiset, frame, count_shuffled_rows

ROWS = [
    (doc_id, " ".join(str(doc_id * step % 997) for step in range(30)))
    for doc_id in range(400)
]
COUNTS = Counter(int(word) for _, text in ROWS for word in text.split())


@pytest.mark.parametrize(
    "from_table", [False, True], ids=["counted together", "looked up"]
)
def test_relayed_lookup_matches_direct_lookup_and_shuffles_fewer_rows(
    spark, monkeypatch, from_table
):
    def extract_keys(texts):
        return np.array([int(word) for text in texts for word in text.split()])

    def sum_counts(block, lookup_rows):
        lookup = KeyLookupResult.of(lookup_rows)
        return [
            block["doc_id"].to_numpy(),
            [lookup[extract_keys([text])].sum() for text in block["text"].to_pylist()],
        ]

    blocks = DocumentBlocks.deal(frame(spark, ROWS, "doc_id bigint, text string"), 600)
    shuffled_row_counts = []
    counts_df = materialize(frame(spark, COUNTS.items(), "key bigint, count bigint"))
    expected = to_multiset(
        (doc_id, sum(COUNTS[int(word)] for word in text.split()))
        for doc_id, text in ROWS
    )
    for max_direct_blocks in (blocks.count, blocks.count - 1):
        monkeypatch.setattr("rowtide.llm.blocks.MAX_DIRECT_BLOCKS", max_direct_blocks)
        lookup_results = (
            blocks.look_up(counts_df, extract_keys)
            if from_table
            else blocks.count_together(extract_keys, lambda total: total)
        )
        result = blocks.finish_documents(
            lookup_results, sum_counts, "doc_id bigint, total bigint"
        )
        assert to_multiset(result) == expected
        shuffled_row_counts.append(count_shuffled_rows(result))
    assert shuffled_row_counts[1] < shuffled_row_counts[0] / 2
