"""Fill-in-the-middle training texts: prefix and suffix first, the middle last.

Texts are cut at code points but stored as UTF-8. The characters that take more
than one byte are kept in a sparse index of their positions and excess bytes; a
binary search in it turns a cut into its byte offset, and text without such
characters needs no more than the cut itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CutIndex:
    """Byte offsets of code-point positions in one UTF-8 text."""

    def __init__(self, data: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        kinds = data[leads]
        excess = 1 + (kinds >= 0xE0).astype(np.int64) + (kinds >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.positions = leads - self.excess[:-1]
        self.n_chars = len(data) - int(self.excess[-1])

    def offset(self, cut: int) -> int:
        """Bytes before the first ``cut`` code points end."""
        return cut + int(self.excess[np.searchsorted(self.positions, cut)])


def draws(doc_id: int | None, seed: str) -> list[int]:
    """Four repeatable random numbers below 2**32 for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def fill_in_middle(
    docs: DataFrame, seed: str = "1", percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``docs`` for fill-in-the-middle training.

    Two random cuts split a text into prefix, middle and suffix. Form ``psm``
    puts prefix, suffix, middle behind their marks; ``suffix_first_percent`` of
    the rearranged texts take form ``spm``: suffix, prefix, middle. Form
    ``plain`` is the text as it was: texts not drawn, empty ones, and those that
    hold a mark already. Null counts as empty, a null ``doc_id`` as one more
    document; repeated rows give repeated results and other columns are ignored.

    Returns ``doc_id, output, form, n, prefix_chars, middle_chars`` per row, in
    code points; the last two are null for plain texts.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearranged(doc_id: int | None, text: bytes) -> tuple:
        index = CutIndex(np.frombuffer(text, np.uint8))
        n = index.n_chars
        first, second, drawn, order = draws(doc_id, seed)
        if not n or drawn % 100 >= percent or any(mark in text for mark in marks):
            return text, "plain", n, None, None
        low, high = sorted((first % (n + 1), second % (n + 1)))
        start, end = index.offset(low), index.offset(high)
        prefix, suffix = marks[0] + text[:start], marks[1] + text[end:]
        form, parts = ("spm", (suffix, prefix)) if order % 100 < suffix_first_percent else ("psm", (prefix, suffix))
        return b"".join((*parts, marks[2], text[start:end])), form, n, low, high - low

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [
                rearranged(doc_id, (text.as_py() or "").encode())
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange,
        "doc_id long, output string, form string, n long, prefix_chars long, middle_chars long",
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    from_psm = F.concat(
        F.substring_index(F.substring_index(head, SUFFIX, 1), PREFIX, -1),
        middle,
        F.substring_index(head, SUFFIX, -1),
    )
    from_spm = F.concat(
        F.substring_index(head, PREFIX, -1),
        middle,
        F.substring_index(F.substring_index(head, PREFIX, 1), SUFFIX, -1),
    )
    return F.when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)
