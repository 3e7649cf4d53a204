"""Detect matches in text and represent them as spans of code points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """A span detector. `find` returns (start, end) offsets, and only runs if the much faster RE2 prefilter `clue` matches."""

    clue: str
    find: Callable[[str], Iterable[tuple[int, int]]]


def detect_spans(
    texts: list[bytes], detectors: Mapping[str, Detector]
) -> list[list[Span]]:
    """Run every detector and return the spans for each text, using the detector's name as the span kind."""
    text_array = pa.array(texts, pa.binary())
    spans_by_text = [[] for _ in texts]
    for kind, (prefilter, find) in detectors.items():
        for text_index in np.flatnonzero(
            pc.match_substring_regex(text_array, prefilter)
        ).tolist():
            spans_by_text[text_index].extend(
                Span(kind, *span)
                for span in find(texts[text_index].decode(errors="replace"))
            )
    return spans_by_text


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of `kinds`."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))
