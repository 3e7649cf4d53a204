"""String helpers for length, masking, quoting and range bucketing. Lengths are in Unicode code points."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, column, first_matching_label


def unpadded_length(text: ColumnOrName) -> Column:
    """Return the length without trailing spaces, which SQL string types treat as padding."""
    return F.length(F.rtrim(text))


def partial_mask(text: ColumnOrName, prefix: int, padding: str, suffix: int) -> Column:
    """Mask all but a string's prefix and suffix. A string too short to mask is replaced entirely by `padding`."""
    text = column(text)
    masked_text = F.concat(
        F.left(text, F.lit(prefix)), F.lit(padding), F.right(text, F.lit(suffix))
    )
    return F.when(F.length(text) > prefix + suffix, masked_text).when(
        text.isNotNull(), padding
    )


def quote_name(name: ColumnOrName) -> Column:
    """Quote an identifier in square brackets, escaping closing brackets by doubling them."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def alphabetic_range_label(
    text: ColumnOrName, upper_bounds: Mapping[str, str], default_label: str
) -> Column:
    """Return the first label whose upper bound sorts after `text`, or `default_label` if none does or `text` is null.

    Comparisons use the case-insensitive Unicode collation.
    """
    collated = F.collate(column(text), "UNICODE_CI")
    return F.coalesce(
        first_matching_label(
            (collated < bound, label) for label, bound in upper_bounds.items()
        ),
        F.lit(default_label),
    )
