"""Packing of tokenised documents into training sequences of several lengths.

The longest window takes whole windows of long documents as they are. What is left of each document
goes to the smallest window that holds it (2048, 1024, 512 or 256 ids). The gaps there are then
filled from the shortest remainders, cut where a gap ends, so nearly every sequence is exactly as
long as its window. Sequences are ordered from long to short windows and dealt into step groups of
equal token counts, which window lengths that halve divide without a rest.

Each task packs the documents it reads, about 4 MB of text at a time: nothing is shuffled, and only
the last gaps of such a portion stay open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linesmith.llm.tokens import binary_column, word_tokenizer
from linesmith.llm.words import text_chunks

WINDOWS = (2048, 1024, 512, 256)
STEP_TOKENS = 32 * WINDOWS[0]


def pack_lengths(lengths: np.ndarray, windows: tuple[int, ...] = WINDOWS) -> dict[str, np.ndarray]:
    """Pieces of documents with these token counts (at least 1 each), ordered by document and start.

    Gives arrays ``doc``, ``start``, ``length``, ``sequence``, ``offset`` for the pieces and
    ``window`` for the sequences, which are numbered from long to short windows.
    """
    longest = windows[0]
    whole, rest = lengths // longest, lengths % longest
    doc = np.repeat(np.arange(len(lengths)), whole)
    full = len(doc)
    start = (np.arange(full) - np.repeat(np.cumsum(whole) - whole, whole)) * longest

    order = np.argsort(-rest, kind="stable")
    order = order[:np.count_nonzero(rest)]
    size = rest[order]
    steps = np.array(windows[::-1])
    room = steps[np.searchsorted(steps, size)]
    # The first remainders open a sequence each; the others fill their gaps as far as they go.
    gaps = np.cumsum(room - size)
    others = size.sum() - np.cumsum(size)
    bases = min(int(np.searchsorted(-(others - gaps), 0)) + 1, len(order))
    gap_ends = gaps[:bases]
    fill_ends = np.cumsum(size[bases:])
    cuts = np.unique(np.concatenate([[0], gap_ends, fill_ends]))
    cuts = cuts[cuts <= (fill_ends[-1] if len(fill_ends) else 0)]
    a, b = cuts[:-1], cuts[1:]
    filler = np.searchsorted(fill_ends, a, "right")
    into = np.searchsorted(gap_ends, a, "right")
    gap_starts = gap_ends - (room - size)[:bases]

    window = np.concatenate([np.full(full, longest), room[:bases]])
    pieces = {
        "doc": np.concatenate([doc, order[:bases], order[bases:][filler]]),
        "start": np.concatenate([start, (lengths - rest)[order[:bases]],
                                 (lengths - rest)[order[bases:]][filler]
                                 + a - (fill_ends - size[bases:])[filler]]),
        "length": np.concatenate([np.full(full, longest), size[:bases], b - a]),
        "sequence": np.concatenate([np.arange(full + bases), full + into]),
        "offset": np.concatenate([np.zeros(full + bases, np.int64),
                                  size[:bases][into] + a - gap_starts[into]]),
    }
    by_document = np.lexsort((pieces["start"], pieces["doc"]))
    return {k: v[by_document] for k, v in pieces.items()} | {"window": window}


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                   windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack every whole ``text`` (null: empty), each followed by ``end_id``; one row per piece.

    Returns ``doc_id``, ``start`` (the piece's place in its document), ``ids`` (little-endian
    unsigned 32-bit integers), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's
    place in the sequence), ``window`` and ``step_group``. ``windows`` halve from the first on;
    ``step_tokens`` is a multiple of the first. Repeated documents are packed as often as they
    occur; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        sequence = group = TaskContext.get().partitionId() << 36
        for chunk in text_chunks(batches, "text"):
            ids, first = tokenizer.encode(chunk.column("text"), end_id)
            lengths = np.diff(first)
            p = pack_lengths(lengths, windows)
            window = p.pop("window")
            step = (np.cumsum(window) - window) // step_tokens
            ends = np.concatenate([[0], np.cumsum(p["length"])])
            yield pa.record_batch(
                [chunk.column("doc_id").take(pa.array(p["doc"])), pa.array(p["start"]),
                 binary_column(ids.astype("<u4"), ends), pa.array(p["length"]),
                 pa.array(lengths[p["doc"]]), pa.array(sequence + p["sequence"]),
                 pa.array(p["offset"]), pa.array(window[p["sequence"]]),
                 pa.array(group + step[p["sequence"]])],
                ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset", "window",
                 "step_group"])
            sequence, group = sequence + len(window), group + int(step[-1]) + 1

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(pack, "doc_id long, start long, ids binary, length long, doc_tokens long, "
                                 "sequence_id long, offset long, window long, step_group long")
