"""Split large CSV files into records in parallel, even when quoted values contain line breaks.

Spark reads a multiline CSV file in one task, because whether a line starts inside quotes depends on all preceding
text. However, each line's transition on that quote state (keep, flip or set) depends only on the line itself.
Transitions compose, so each file split computes its own, and a prefix scan over the splits gives the initial state
of each split and therefore of each line. In well-formed files this is equivalent to quote parity. As in Spark's
reader, a stray quote inside an unquoted value is treated as a literal and does not affect subsequent records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.joins import join_aggregate
from rowtide.plans.ordered import OrderedGroups, max_preceding

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_VALUE = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_VALUE},)*+"{_QUOTED_TEXT}\z'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files with LF or CRLF line endings into one `text` row per record. `is_first` marks each file's first."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        F.array(
            *(
                F.concat(F.lit(prefix), "value").rlike(_ENDS_IN_QUOTES)
                for prefix in ("", '"')
            )
        ).alias("effect"),
    )
    split_window = Window.partitionBy("file", "range").orderBy("line")
    is_first = (F.col("range") == 0) & (F.row_number().over(split_window) == 1)
    lines_df = materialize(
        _with_preceding_transition(lines_df, split_window).withColumn(
            "is_first", is_first
        )
    )

    cumulative_transition = F.transform(
        "earlier", lambda state: _apply_transition("effect", state)
    )
    splits_df = lines_df.groupBy("file", "range").agg(
        F.max_by(cumulative_transition, "line").alias("effect")
    )
    splits_df = _with_preceding_transition(
        splits_df, Window.partitionBy("file").orderBy("range")
    )
    lines_df = join_aggregate(
        lines_df,
        splits_df.select("file", "range", F.col("earlier")[0].alias("state")),
        ["file", "range"],
    )

    is_continuation = _apply_transition("earlier", F.col("state"))
    is_fragment = is_continuation | _apply_transition("effect", is_continuation)
    fragments_df = lines_df.where(is_fragment).select(
        "file", "range", "line", "text", "is_first", is_continuation.alias("continues")
    )
    records_df = (
        lines_df.where(~is_fragment)
        .select("text", "is_first")
        .union(_assemble_multiline_records(fragments_df))
    )
    return records_df.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where(
        F.col("text") != ""
    )


def _with_preceding_transition(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add column `earlier`, the composed transition of all preceding rows in the window.

    A transition is a pair of booleans: whether the text ends inside quotes when it starts outside them, and when
    it starts inside them.
    """
    preceding, (from_outside, from_inside) = window.rowsBetween(
        Window.unboundedPreceding, -1
    ), _unpack_transition("effect")
    flip_count = F.count_if(from_outside & ~from_inside).over(preceding)
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside.cast("int") + F.col("flips")),
        ignorenulls=True,
    )
    states = (
        (F.coalesce(last_reset.over(preceding), F.lit(initial_state)) + F.col("flips"))
        % 2
        == 1
        for initial_state in (0, 1)
    )
    return (
        df.withColumn("flips", flip_count)
        .withColumn("earlier", F.array(*states))
        .drop("flips")
    )


def _unpack_transition(transition_col: str) -> tuple[Column, Column]:
    return F.col(transition_col)[0], F.col(transition_col)[1]


def _apply_transition(transition_col: str, state: Column) -> Column:
    from_outside, from_inside = _unpack_transition(transition_col)
    return F.when(state, from_inside).otherwise(from_outside)


def _assemble_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate lines into multiline records. Each line where `continues` is false starts a new record."""
    fragments_df, row_count = materialize_with_count(fragments_df)
    record_start = F.when(~F.col("continues"), F.struct("range", "line"))
    with_start = OrderedGroups.of(
        fragments_df, ["file"], ["range", "line"], row_count=row_count
    ).scan(start=max_preceding(record_start))
    sorted_lines = F.array_sort(F.collect_list(F.struct("range", "line", "text")))
    by_record = with_start.rows.groupBy("file", F.coalesce(record_start, "start"))
    records_df = by_record.agg(
        F.array_join(sorted_lines["text"], "\n").alias("text"),
        F.bool_or("is_first").alias("is_first"),
    )
    return records_df.select("text", "is_first")
