"""Rearrange documents so that a left-to-right model learns to fill in their middle.

A document is cut between tokens (runs of ASCII letters, or single other
characters) or between any characters into prefix, middle and suffix, and
written with the middle last.
Texts are cut as bytes. A sparse index of the characters that take more than
one byte turns byte cuts into code points and back: between two such
characters a conversion only adds a constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.frames import packed, table
from tillstar.llm.words import byte_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
SEED = 1
MOVED_PERCENT = 90  # of the documents; the others stay plain
SUFFIX_FIRST_PERCENT = 20  # of the moved ones
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"

LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class MultibyteIndex:
    """Where UTF-8 bytes ``data`` depart from one byte per character.

    Holds the byte position of each multibyte character and the bytes beyond
    one that it and those before it take, so pure ASCII needs no entry.
    """

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([np.zeros(1, np.int64), np.cumsum(extra)])
        self.char_at = self.at - self.excess[:-1]

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """Number of characters before each byte position (between characters)."""
        return cuts - self.excess[np.searchsorted(self.at, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Byte position after so many characters."""
        return cuts + self.excess[np.searchsorted(self.char_at, cuts)]


def token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where tokens begin, over all rows of a block.

    A character begins a token unless it continues its row's run of letters.
    """
    letter = LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    edges = offsets[:-1]
    begins[edges[edges < len(data)]] = True
    return np.flatnonzero(begins)


def _rearranged(text: bytes, first: int, last: int, suffix_first: bool) -> bytes:
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if suffix_first:
        return b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle)
    return b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle)


def _token_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each row, and the byte positions of its cuts after ``draws`` modulo (tokens + 1) of them."""
    starts = token_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    n = np.diff(first)
    # A cut after all of a row's tokens is where the next row begins.
    places = np.append(starts, len(data))[first[:-1, None] + draws % (n[:, None] + 1)]
    return n, np.minimum(places, offsets[1:, None])


def _character_cuts(index: MultibyteIndex, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_token_cuts`` with every character as a token."""
    first = index.to_chars(offsets)
    n = np.diff(first)
    return n, index.to_bytes(first[:-1, None] + draws % (n[:, None] + 1))


def _transform_block(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str) -> tuple:
    """The result columns of one block's rows; ``draws`` has four numbers for each."""
    index = MultibyteIndex(data)
    if unit == "token":
        n, places = _token_cuts(data, offsets, draws[:, :2])
    else:
        n, places = _character_cuts(index, offsets, draws[:, :2])
    places = np.sort(places, axis=1)
    chars = index.to_chars(places) - index.to_chars(offsets[:-1, None])
    forms, outputs = [], []
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        text = data[start:end].tobytes()
        if not text or draws[i, 2] % 100 >= MOVED_PERCENT or any(m.encode() in text for m in MARKERS):
            forms.append("plain")
            outputs.append(text)
            continue
        suffix_first = draws[i, 3] % 100 < SUFFIX_FIRST_PERCENT
        forms.append("spm" if suffix_first else "psm")
        outputs.append(_rearranged(text, places[i, 0] - start, places[i, 1] - start, suffix_first))
    plain = np.array([form == "plain" for form in forms], bool)
    return n, forms, np.ma.array(chars[:, 0], mask=plain), np.ma.array(chars[:, 1] - chars[:, 0], mask=plain), outputs


def _long(values) -> pa.Array:
    return pa.array(np.ma.getdata(values), pa.int64(), mask=np.ma.getmaskarray(values))


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED, unit: str = "token"
) -> DataFrame:
    """(row, n, form, prefix_chars, middle_chars, output) of every document.

    ``row`` holds all columns given, whatever their names, and ``n`` the
    number of units ("token" or "character") it may be cut between. ``output`` is prefix, suffix and middle ("psm"), suffix,
    prefix and middle ("spm"), each behind its marker, or the text as it is
    ("plain"; then the lengths are null). Empty and null texts and those that
    already hold a marker stay plain. The choice depends on the seed and the
    key alone, so reruns agree and equal keys are cut at the same draws; a
    null key counts as an empty one.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"unit must be token or character, not {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(packed(docs).alias("row"), draws.alias("draws"))
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
            for first, data, offsets in byte_blocks(pc.struct_field(batch.column(0), place)):
                count = len(offsets) - 1
                n, forms, prefix, middle, outputs = _transform_block(data, offsets, numbers[first : first + count], unit)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count),
                        _long(n),
                        pa.array(forms, pa.string()),
                        _long(prefix),
                        _long(middle),
                        pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    ["row", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return rows.mapInArrow(run, T.StructType(rows.select("row").schema.fields + T.StructType.fromDDL(RESULT).fields))


def _split(text: Column, marker: str) -> tuple[Column, Column]:
    """What stands before and after the first ``marker``."""
    before = F.substring_index(text, marker, 1)
    return before, F.substr(text, F.length(before) + F.lit(len(marker) + 1))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``."""
    _, body = _split(output, PREFIX)
    psm_prefix, rest = _split(body, SUFFIX)
    psm_suffix, psm_middle = _split(rest, MIDDLE)
    _, body = _split(output, SUFFIX)
    spm_suffix, rest = _split(body, PREFIX)
    spm_prefix, spm_middle = _split(rest, MIDDLE)
    return (
        F.when(form == "psm", F.concat(psm_prefix, psm_middle, psm_suffix))
        .when(form == "spm", F.concat(spm_prefix, spm_middle, spm_suffix))
        .otherwise(output)
    )


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts of every document with hashes of its output and of the text rebuilt from that output."""
    found = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
