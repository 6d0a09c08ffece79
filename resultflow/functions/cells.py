"""The cells of many lines at once, as Arrow and numpy arrays.

Splitting a line and reading its numbers is most of the work on a wide file.
Here the cells of a batch of lines lie in one array, so that each step takes
them all together.  The rules are those of :mod:`resultflow.functions.text` and
:mod:`resultflow.functions.values`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from resultflow.functions.text import MISSING_TOKENS, SEPARATOR

SLICE_BYTES = 4 * 1024 * 1024  # text handled at once
EXACT_BELOW = 2.0**53  # from here on, neighbouring integers are the same double
COUNTS = ["missing", "text", "ints", "zeros", "ones"]
HASHES = [f"{h}_{k}" for h in ("h_num", "h_int", "h_txt") for k in range(2)]
SUMS = ", ".join(f"{name} long" for name in ["file_id", "pos", "n", *COUNTS, *HASHES])

_SPACE = r"[ \t\n\x0B\f\r]*"
_NUMBER = rf"^{_SPACE}[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf(inity)?)){_SPACE}$"
# What each byte adds to a cell's weight: a plain decimal weighs nothing but its minus sign and its point.
_POINT, _MINUS, _OTHER = 1, 15, 255
_WEIGHTS = bytes(0 if byte in b"0123456789" else _POINT if byte in b"." else _MINUS if byte in b"-" else _OTHER for byte in range(256))


def _mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array without nulls."""
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return offsets - offsets[0], np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, eight bytes at a time."""
    if not len(texts):
        return np.zeros(0, np.uint64)
    offsets, data = _parts(texts)
    words = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = np.diff(offsets)
    h = _mixed(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rows, at = np.arange(len(left)), offsets[:-1]
    while len(rows):
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        word = np.where(left > 0, words[at] << (unused % np.uint64(64)), np.uint64(0))
        h[rows] = _mixed(h[rows] * np.uint64(0x9E3779B97F4A7C15) + word)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return h


def _exact_digits(text: str) -> str:
    """An integer literal in one spelling."""
    text = text.strip()
    digits = text.lstrip("+-").lstrip("0")
    return ("-" if text.startswith("-") else "") + digits


@dataclass
class Cells:
    """Cells of some lines, one after another: their text, and what it says."""

    starts: np.ndarray   # index of each line's first cell, and the number of cells
    texts: pa.Array
    missing: np.ndarray
    value: np.ndarray    # 0 where the text is no number
    is_number: np.ndarray
    is_integer: np.ndarray

    @classmethod
    def of(cls, fields: pa.Array) -> "Cells":
        """Read lines that are cut into fields already."""
        starts = fields.offsets.to_numpy().astype(np.int64)
        texts = fields.flatten()
        offsets, data = _parts(texts)
        found = np.zeros(len(data) + 1, np.int64)
        np.cumsum(np.frombuffer(data.tobytes().translate(_WEIGHTS), np.uint8), out=found[1:])
        weight = np.diff(found[offsets])
        signed = weight >= _MINUS
        points = weight - _MINUS * signed
        plain = (points <= _POINT) & (np.diff(offsets) > signed + points)
        signed = np.flatnonzero(signed & plain)
        plain[signed] = data[offsets[signed]] == ord("-")  # so the sign is all that weighs as much
        value, is_number, missing = np.zeros(len(texts)), plain.copy(), np.zeros(len(texts), bool)
        is_integer = plain & (points == 0)
        try:
            value[plain] = texts.filter(pa.array(plain)).cast(pa.float64()).to_numpy()
        except pa.ArrowInvalid:  # more digits than the cast takes
            plain[:] = is_integer[:] = False
        other = np.flatnonzero(~plain)
        rest = texts.take(pa.array(other))
        missing[other] = pc.is_in(rest, pa.array(MISSING_TOKENS, rest.type)).to_numpy(zero_copy_only=False)
        found = pc.match_substring_regex(rest, _NUMBER).to_numpy(zero_copy_only=False)
        is_number[other] = found
        numbers = rest.filter(pa.array(found)).to_pylist()
        value[other[found]] = [float(text) for text in numbers]
        is_integer[other[found]] = [text.strip().lstrip("+-").isdigit() for text in numbers]
        return cls(starts - starts[0], texts, missing, value, is_number, is_integer)


def split_lines(batch: pa.RecordBatch):
    """Pieces of a batch with the fields of their lines, given as ``line`` or, where that is null, as a JSON list in ``fields``."""
    step = max(1, int(len(batch) * SLICE_BYTES / max(1, batch.nbytes)))
    for start in range(0, len(batch), step):
        piece = batch.slice(start, step)
        whole = piece["line"].is_valid()
        plain, cut = piece.filter(whole), piece.filter(pc.invert(whole))
        if len(plain):
            yield plain, pc.split_pattern(plain["line"], SEPARATOR)
        if len(cut):
            yield cut, pa.array([json.loads(text) for text in cut["fields"].to_pylist()], pa.list_(pa.string()))


def _sums(rows: pa.RecordBatch, cells: Cells) -> pa.RecordBatch:
    """Sums per file and position over the cells of some lines."""
    files, code = np.unique(rows["file_id"].to_numpy(), return_inverse=True)
    widths = np.diff(cells.starts)
    widest = np.zeros(len(files), np.int64)
    np.maximum.at(widest, code, widths)
    first = np.concatenate([[0], np.cumsum(widest)])
    slot = np.arange(cells.starts[-1]) + np.repeat(first[code] - cells.starts[:-1], widths)
    place = np.repeat(rows["line_key"].to_numpy().astype(np.uint64), widths) if "line_key" in rows.schema.names else np.uint64(0)

    def hashed(name: str, slots: np.ndarray, h: np.ndarray, where: np.ndarray) -> dict[str, np.ndarray]:
        h = _mixed(h + place[where]) if place.ndim else h
        # Exact: a piece has far fewer than 2**21 lines, and each half of a hash has 32 bits.
        halves = (h & np.uint64(0xFFFFFFFF), h >> np.uint64(32))
        return {f"{name}_{k}": np.bincount(slots, half, first[-1]).astype(np.int64) for k, half in enumerate(halves)}

    number, present = np.flatnonzero(cells.is_number), np.flatnonzero(~cells.missing)
    # Each cell is of one class: missing, text, or a number that is an integer or not, and zero, one or neither.
    classes = np.where(cells.is_number, 2 + 3 * cells.is_integer + (cells.value == 0) + 2 * (cells.value == 1), ~cells.missing)
    missing, text, *numbers = np.bincount(8 * slot + classes, minlength=8 * first[-1]).reshape(-1, 8).T
    large = np.flatnonzero(cells.is_integer & (np.abs(cells.value) >= EXACT_BELOW))
    digits = pa.array([_exact_digits(text) for text in cells.texts.take(pa.array(large)).to_pylist()], pa.string())
    out = {
        "n": missing + text + sum(numbers), "missing": missing, "text": text, "ints": sum(numbers[3:]),
        "zeros": numbers[1] + numbers[4], "ones": numbers[2] + numbers[5],
        **hashed("h_num", slot[number], _mixed((cells.value[number] + 0.0).view(np.uint64)), number),  # -0.0 becomes 0.0
        **hashed("h_int", slot[large], text_hashes(digits), large),
        **hashed("h_txt", slot[present], text_hashes(cells.texts)[present], present),
    }
    file_id, pos = np.repeat(files, widest), np.arange(first[-1]) - np.repeat(first[:-1], widest) + 1
    return pa.RecordBatch.from_pydict({"file_id": file_id, "pos": pos, **out})


def position_sums(batches):
    """For lines (``file_id, line, fields`` and maybe ``line_key``), what :data:`SUMS` names per file and position.

    ``line_key`` makes the hashes tell where a value stands.
    """
    for batch in batches:
        for rows, fields in split_lines(batch):
            yield _sums(rows, Cells.of(fields))


def read_cells(batches, with_text: bool = True):
    """Lines with their cells as two lists in place of ``line`` and ``fields``: ``raw`` text, and ``value`` as a number.

    Missing cells are null, and so is the value of a text that is no number.
    """
    for batch in batches:
        for rows, fields in split_lines(batch):
            cells = Cells.of(fields)
            lists = {"value": pa.array(cells.value, mask=~cells.is_number)}
            if with_text:
                lists = {"raw": pc.if_else(pa.array(cells.missing), pa.scalar(None, pa.string()), cells.texts)} | lists
            offsets = pa.array(cells.starts, pa.int32())
            kept = rows.drop_columns(["line", "fields"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *[pa.ListArray.from_arrays(offsets, flat) for flat in lists.values()]],
                                             names=[*kept.schema.names, *lists])


def read_values(batches):
    """The same without the text, which costs more to hand on than the numbers."""
    return read_cells(batches, with_text=False)
