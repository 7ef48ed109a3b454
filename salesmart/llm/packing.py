"""Packing token sequences with a controlled mixture of sources.

Every source is a queue of its documents' tokens. Deficit round-robin fills
windows of about one sequence length: per window a source earns its share of
the tokens. It waits until it has earned a whole piece, gives that and carries
the remainder into the next windows, so that texts are not cut into scraps. What source s has given after w windows is
therefore a plain function of w, its share and its size, so any task can place
its documents once it knows how many tokens its queues hold before it. The
windows follow each other without gaps and are cut into sequences.

Token ids are written once, next to their documents. Only counts per task and
source are summed over the cluster; ids are never shuffled.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.operators.joins import broadcast_if_small

TOKENS_SCHEMA = "queue string, doc_id long, task int, before long, n_tokens long, ids binary"
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
ROWS_PER_BATCH = 500


# How byte-level BPE splits a text into words before it merges bytes.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# tiktoken fails to split a run of about a million white-space characters (as WORD_PATTERN has them).
LONG_BLANK = 100_000
LONG_BLANKS = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_BLANK},}}")


def load_byte_bpe(path: str) -> Callable[[str], list[int]]:
    """An encoder with the byte-level BPE model of a tokenizers JSON file.

    As in that library, an added token that stands in a text becomes its own id.
    tiktoken encodes several times faster. It merges by token id, which gives the
    same ids if the file's merges come in the order of their ids; otherwise this
    raises ValueError.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    # Printable characters stand for their own byte, the others for those from 256 up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][first + second] for first, second in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    single = [model["vocab"][char] for char in byte_of]
    words = {i: word for word, i in model["vocab"].items()}
    ranks = {bytes(byte_of[c] for c in words[i]): i for i in [*single, *merged]}
    encode, encode_word = (
        tiktoken.Encoding(
            "byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        for pattern in (WORD_PATTERN, r"(?s).+")
    )

    def encode_plain(text: str) -> list[int]:
        if len(text) < LONG_BLANK:
            return encode(text)
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The run is one word, but its last character goes with what follows.
            end = run.end() - (run.end() < len(text))
            ids += encode(text[at : run.start()]) + encode_word(text[run.start() : end])
            at = end
        return ids + encode(text[at:])

    longest_first = sorted(added, key=len, reverse=True)
    around_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def encode_any(text: str) -> list[int]:
        if not any(token in text for token in added):
            return encode_plain(text)
        parts = around_added.split(text)
        return [i for part in parts for i in ([added[part]] if part in added else encode_plain(part))]

    return encode_any


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of each row's text and their place in the queue of its source.

    ``before`` counts the tokens that the same task has put into the same
    queue earlier. ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, filled = load_byte_bpe(tokenizer_path), {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                queues, doc_ids, texts = batch.slice(at, ROWS_PER_BATCH).to_pydict().values()
                before, counts, ids = [], [], []
                for queue, text in zip(queues, texts, strict=True):
                    tokens = array("I", encode(text or ""))
                    tokens.append(end_id)
                    before.append(filled.get(queue, 0))
                    counts.append(len(tokens))
                    filled[queue] = before[-1] + len(tokens)
                    ids.append(tokens.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(queues, pa.string()), pa.array(doc_ids, pa.int64()),
                        pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                        pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    ["queue", "doc_id", "task", "before", "n_tokens", "ids"],
                )

    queue = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    return docs.select(queue.alias("queue"), "doc_id", "text").mapInArrow(run, TOKENS_SCHEMA)


class RoundRobin:
    """What each queue has given after any number of windows.

    ``sizes`` are the queues' tokens and ``weights`` their target shares. A
    queue that runs dry leaves its share to the others. Time runs in tokens per
    unit of weight, so between two queues running dry all earn at constant rates.
    A queue gives pieces of ``piece`` tokens and at last its rest; queues start
    with different credits, so that they don't all give in the same window.
    """

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, window: int, piece: int = 1):
        self.sizes, self.weights, self.window, self.piece = sizes, weights, window, piece
        self.credit = (np.arange(len(sizes)) * 0.618034 % 1 * piece).astype(np.int64)
        self.windows = -(-int(sizes.sum()) // window)
        dry = np.unique(np.append(0.0, sizes / weights))
        self.times = dry
        self.totals = np.minimum(sizes, dry[:, None] * weights).sum(axis=1)

    def given(self, windows: np.ndarray) -> np.ndarray:
        """Tokens given by each queue (columns) after so many windows (rows)."""
        time = np.interp(windows * float(self.window), self.totals, self.times)
        earned = np.minimum(self.sizes, np.ceil(time[:, None] * self.weights)).astype(np.int64)
        whole = np.minimum(self.sizes, (earned + self.credit) // self.piece * self.piece)
        given = np.where(earned < self.sizes, whole, self.sizes)
        given[windows >= self.windows] = self.sizes
        given[windows <= 0] = 0
        return given

    def windows_of(self, queue: int, start: int, end: int) -> np.ndarray:
        """Consecutive windows that cover the tokens ``start`` to ``end`` of a queue, and the next."""
        first, last = np.interp(
            np.array([start, end]) / self.weights[queue], self.times, self.totals
        ) / self.window
        first, last, step = int(first) - 1, int(last) + 2, 1
        while first > 0 and self.given(np.array([first]))[0, queue] > start:
            first, step = first - step, 2 * step
        while last < self.windows and self.given(np.array([last]))[0, queue] < end:
            last, step = last + step, 2 * step
        return np.arange(max(first, 0), min(last, self.windows) + 1)


def cut(robin: RoundRobin, queue: int, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut documents that lie at ``starts`` in a queue where windows and sequences end.

    Returns per piece: the document's index, the piece's start in it, its
    length, and its place in the packed stream of all sequences.
    """
    ends = starts + sizes
    windows = robin.windows_of(queue, int(starts.min()), int(ends.max()))
    given = robin.given(windows)
    own = given[:, queue]
    # Queues take turns in order: those before this one have had theirs in the window already.
    place = given[1:, :queue].sum(axis=1) + given[:-1, queue:].sum(axis=1)
    points = np.unique(np.concatenate([starts, ends, own[(own > starts.min()) & (own < ends.max())]]))
    begin, length = points[:-1], np.diff(points)
    window = np.searchsorted(own, begin, side="right") - 1
    at = place[window] + begin - own[window]
    # A piece may reach into the next sequence.
    parts = (at + length - 1) // robin.window - at // robin.window + 1
    piece = np.repeat(np.arange(len(at)), parts)
    number = np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.maximum(at[piece], (at[piece] // robin.window + number) * robin.window)
    high = np.minimum(
        at[piece] + length[piece], (at[piece] // robin.window + number + 1) * robin.window
    )
    begin = begin[piece] + low - at[piece]
    doc = np.searchsorted(starts, begin, side="right") - 1
    inside = begin < ends[doc]
    return tuple(x[inside] for x in (doc, begin - starts[doc], high - low, low))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    piece_length: int | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``sequence_length`` tokens.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. A null text counts as empty, every document ends with ``end_id``,
    a null source is a queue of its own, and a repeated row is packed each time.
    ``weights`` are the target shares by source (1 if missing); by default a
    source's share is that of its tokens, so that all queues end together.
    Sources take turns with ``piece_length`` tokens, by default a quarter of a
    sequence; shorter pieces come only at the ends of documents and sequences.
    ``tokenizer_path`` is a file of the tokenizers library that executors can
    read, with a byte-level BPE model.

    Returns one row per piece: ``doc_id, start, length, doc_tokens,
    sequence_id, offset, ids``. Each token is in exactly one piece and each
    sequence but the last is full; see :func:`padded_sequences`. One row per
    source passes through the driver, and each piece costs work in proportion
    to the number of sources.
    """
    tokens = stored(tokenize(docs, tokenizer_path, end_id), "tokens", compression="zstd")
    by_task = tokens.groupBy("queue", "task").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(
        by_task.select("queue", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")),
        "queue-bases",
    )
    sizes = {r.queue: r.n for r in by_task.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    queues = {name: i for i, name in enumerate(sorted(sizes))}
    totals = np.array([sizes[q] for q in queues], dtype=np.int64)
    named = {"" if source is None else f"s{source}": w for source, w in (weights or {}).items()}
    shares = np.array([named.get(q, 1.0) for q in queues]) if weights else totals.astype(float)

    piece = piece_length or max(1, sequence_length // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        robin = RoundRobin(totals, shares, sequence_length, piece)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(at, ROWS_PER_BATCH)
                start = rows["base"].to_numpy() + rows["before"].to_numpy()
                doc_ids, counts, ids = rows["doc_id"], rows["n_tokens"].to_numpy(), rows["ids"]
                queue = np.array([queues[q] for q in rows["queue"].to_pylist()])
                pieces = []
                for q in np.unique(queue):
                    mine = np.flatnonzero(queue == q)
                    mine = mine[np.argsort(start[mine])]
                    doc, *rest = cut(robin, q, start[mine], counts[mine])
                    pieces.append((mine[doc], *rest))
                doc, begin, length, place = (np.concatenate(x) for x in zip(*pieces, strict=True))
                binary = ids.to_pylist()
                parts = [
                    binary[d][4 * b : 4 * (b + n)]
                    for d, b, n in zip(doc.tolist(), begin.tolist(), length.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.take(pa.array(doc)), pa.array(begin), pa.array(length),
                        pa.array(counts[doc]), pa.array(place // sequence_length),
                        pa.array(place % sequence_length), pa.array(parts, pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    placed = tokens.join(broadcast_if_small(bases), ["queue", "task"])
    return placed.select("queue", "doc_id", "base", "before", "n_tokens", "ids").mapInArrow(
        run, PIECES_SCHEMA
    )


def padded_sequences(pieces: DataFrame, pad_id: int, sequence_length: int = 2048) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids``, padded to full length.

    ``ids`` is an array of ``sequence_length`` numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch["parts"].to_pylist():
                ids = np.frombuffer(b"".join(p["ids"] for p in parts), dtype="<u4").astype(np.int32)
                rows.append(np.append(ids, np.full(sequence_length - len(ids), pad_id, np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["sequence_id"], pa.array(rows, pa.list_(pa.int32()))], ["sequence_id", "ids"]
            )

    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    return pieces.groupBy("sequence_id").agg(parts).mapInArrow(
        decode, "sequence_id long, ids array<int>"
    )
