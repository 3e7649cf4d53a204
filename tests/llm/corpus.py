"""Small test corpora. All texts, names, numbers and credentials in them are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ba do fi gu he ja ké lo mi nü or pa re si tu ve".split()
# Column names that the operators also use for their own columns.
COLLIDING_COLUMN_NAMES = "block count given group kept key label n_words node spans term text_hash token_ids toxic".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ONE"),
    (
        6,
        "İstanbul ſecret: ÉTÉ été 日本語 🙂 x y \x00 \x1c\x85 é it's <|endoftext|>  \n\n end. ",
    ),
    (7, generate_text(1, 80)),
    (7, generate_text(1, 80)),
    (8, generate_text(2, 60)),
    (8, generate_text(3, 60)),
    (None, generate_text(2, 60)),
    (None, None),
    (-9, generate_text(1, 80).upper()),
    (10, generate_text(4, 20_000)),
    (11, "a" * 30_000),
    (12, "same line\n" * 300),
    (2**62, generate_text(1, 80) + " " + generate_text(5, 5)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that have colliding names, plus one that needs quoting."""
    extra_columns = {name: F.lit(name) for name in [*COLLIDING_COLUMN_NAMES, "a.b"]}
    return frame(spark, rows, "doc_id bigint, text string").withColumns(extra_columns)


def read_parquet_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()
