"""Token counts of documents that stay exact under edits without counting texts anew.

A document is cut at white space, where tokens always end. The token counts of these
pieces are the leaves of a segment tree of sums. An edit touches the pieces it overlaps
and the ones next to it, as their text may run into the new text; only these are encoded
again, their first leaf takes the new count, the others become 0, and the sums above them
are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_engine.llm.textarrays import portions, words
from demand_engine.llm.wordtokens import WordEncoder, encoder


class SegmentTree:
    """Sums over token counts: node i covers nodes 2i and 2i + 1; leaves begin at ``size``."""

    def __init__(self, counts: np.ndarray):
        self.size = 1 << max(len(counts) - 1, 0).bit_length()
        self.sums = np.zeros(2 * self.size, np.int64)
        self.sums[self.size : self.size + len(counts)] = counts
        low = self.size
        while low > 1:
            self.sums[low // 2 : low] = self.sums[low : 2 * low].reshape(-1, 2).sum(1)
            low //= 2

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def replace(self, first: int, stop: int, count: int) -> None:
        """Give leaves ``first`` to ``stop`` the joint count ``count``."""
        a, b = self.size + first, self.size + stop - 1
        self.sums[a : b + 1] = 0
        self.sums[a] = count
        while a > 1:
            a, b = a // 2, b // 2
            self.sums[a : b + 1] = self.sums[2 * a : 2 * b + 2].reshape(-1, 2).sum(1)


def edited_regions(starts: np.ndarray, ends: np.ndarray, edits: list[tuple[int, int, bytes]]) -> list[list]:
    """Regions [first piece, stop piece, edits] that ``edits`` (start, stop, new text; by start) touch.

    Edits are in byte positions and do not overlap. A piece is touched if it meets the
    edit or ends or begins right at it; edits that touch common pieces, or each other,
    share a region.
    """
    regions: list[list] = []
    for edit in edits:
        first = int(np.searchsorted(ends, edit[0], "left"))
        stop = max(first, int(np.searchsorted(starts, edit[1], "right")))
        if regions and (first < regions[-1][1] or edit[0] == regions[-1][2][-1][1]):
            regions[-1][1] = max(stop, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([first, stop, [edit]])
    return regions


def edited_text(raw: bytes, starts: np.ndarray, ends: np.ndarray, region: list) -> bytes:
    """The new text of a region: its pieces with the edits made."""
    first, stop, edits = region
    at = min(int(starts[first]), edits[0][0]) if first < stop else edits[0][0]
    text = []
    for a, b, new in edits:
        text += (raw[at:a], new)
        at = b
    text.append(raw[at : max(int(ends[stop - 1]), at)] if first < stop else b"")
    return b"".join(text)


def update(tree: SegmentTree, regions: list[list], tokens: list[int], pieces: int) -> None:
    """Put the new token counts of ``regions`` into the tree of a text of so many pieces."""
    for (first, stop, _), count in zip(regions, tokens):
        if first < stop:
            tree.replace(first, stop, count)
    for (first, stop, _), count in zip(regions, tokens):
        if first == stop:
            # New text between pieces joins the count of a neighbour, once that is settled.
            leaf = min(first, max(pieces - 1, 0))
            tree.replace(leaf, leaf + 1, int(tree.sums[tree.size + leaf]) + count)


def text_counts(texts: list[bytes], count: WordEncoder) -> np.ndarray:
    """Token count of each text."""
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    w = words(data, offsets)
    if not len(w.hash):
        return np.zeros(len(texts), np.int64)
    return np.diff(np.concatenate([[0], np.cumsum(count.counts(data, w))])[w.first])


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of ``documents`` (doc_id, text, edits) before and after their edits.

    ``edits`` is an array of (start, length, text): at code point ``start`` of the original
    text, ``length`` code points give way to ``text``. Parts beyond the text's end, and
    edits that overlap an earlier one, are cut back; null edits change nothing. Returns
    doc_id, n_tokens, n_tokens_edited, text_bytes and encoded_bytes, the part of the edited
    text that was encoded again. A null text counts as empty.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        names = ["doc_id", "n_tokens", "n_tokens_edited", "text_bytes", "encoded_bytes"]
        for batch in batches:
            ids, changes = batch.column(0).to_pylist(), batch.column(2)
            for row, end, data, offsets in portions(batch.column(1)):
                w = words(data, offsets)
                counts = encode.counts(data, w) if len(w.hash) else np.zeros(0, np.int64)
                regions, fresh = [], []
                for i, edits in enumerate(changes.slice(row, end - row).to_pylist()):
                    text = data[offsets[i] : offsets[i + 1]]
                    own = slice(int(w.first[i]), int(w.first[i + 1]))
                    starts, ends = w.start[own] - offsets[i], w.end[own] - offsets[i]
                    regions.append(edited_regions(starts, ends, byte_edits(text, edits)))
                    raw = text.tobytes() if regions[-1] else b""
                    fresh.append([edited_text(raw, starts, ends, r) for r in regions[-1]])
                again = iter(text_counts([t for texts in fresh for t in texts], encode).tolist())
                rows = []
                for i, (own, texts) in enumerate(zip(regions, fresh)):
                    tree = SegmentTree(counts[w.first[i] : w.first[i + 1]])
                    before = tree.total
                    update(tree, own, [next(again) for _ in own], int(w.first[i + 1] - w.first[i]))
                    rows.append((ids[row + i], before, tree.total, int(offsets[i + 1] - offsets[i]), sum(map(len, texts))))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "edits").mapInArrow(
        measure, "doc_id long, n_tokens long, n_tokens_edited long, text_bytes long, encoded_bytes long"
    )


def byte_edits(data: np.ndarray, edits: list[dict] | None) -> list[tuple[int, int, bytes]]:
    """Edits in code points as (start, stop, new text) in bytes, by start and without overlap."""
    wanted = [e for e in edits or [] if e and e["start"] is not None]
    if not wanted:
        return []
    heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    found, last = [], 0
    for e in sorted(wanted, key=lambda e: e["start"]):
        a = min(max(e["start"], 0), len(heads) - 1)
        b = min(a + max(e["length"] or 0, 0), len(heads) - 1)
        a, b = max(int(heads[a]), last), max(int(heads[b]), last)
        found.append((a, b, (e["text"] or "").encode("utf-8", "replace")))
        last = b
    return found
