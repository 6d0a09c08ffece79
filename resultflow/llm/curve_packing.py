"""Pack documents into fixed-length training sequences, similar documents side by side along a Hilbert curve."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import stored, with_running_totals

# How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"  # has the id after the last rank, also where a text contains it
DIMENSIONS = 4
BITS = 8
REMEMBERED = 300_000


class Tokenizer:
    """Byte-level BPE that remembers the ids of words it has seen.

    No token crosses from a word to the space after it, so words with their
    leading space can be encoded one by one.  Texts with white space after a
    space are encoded whole, as runs of white space are cut by what follows them;
    so are texts that contain the end-of-text token.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.size = special[END_OF_TEXT] + 1
        self.known: dict[str, bytes] = {}
        self.whole = re.compile(r" \s|\0|" + re.escape(END_OF_TEXT))

    def ids(self, text: str) -> bytes:
        """The text's token ids as 32-bit integers, one after the other."""
        if self.whole.search(text):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found = self.known, []
        for word in text.replace(" ", "\0 ").split("\0"):
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", self.encoding.encode_ordinary(word)).tobytes()
            found.append(ids)
        return b"".join(found)


def _tokenise(vocabulary: bytes, end_id: int):
    end = array("I", [end_id]).tobytes()

    def run(batches):
        tokenizer = Tokenizer(vocabulary)
        directions = np.random.default_rng(11).choice([-1.0, 1.0], (tokenizer.size, DIMENSIONS)).astype(np.float32)
        rows = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                tokens = [np.frombuffer(tokenizer.ids(text or "") + end, np.uint32) for text in part.column("text").to_pylist()]
                places = np.array([directions[ids].mean(axis=0) for ids in tokens], np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(rows) for _ in tokens], pa.int64()), part.column("doc_id"),
                     pa.array([len(ids) for ids in tokens], pa.int64()),
                     part.column("period"),
                     pa.array([ids.astype(np.uint16 if tokenizer.size <= 65536 else np.uint32).tobytes() for ids in tokens], pa.binary()),
                     *[pa.array(places[:, i]) for i in range(DIMENSIONS)]],
                    names=["row", "doc_id", "doc_tokens", "period", "tokens", *[f"x{i}" for i in range(DIMENSIONS)]])
    return run


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point of a grid with 2**bits steps a side.

    From the coarsest bit to the finest, the cell a point lies in decides how the
    curve is turned inside it; the turned bits, Gray-decoded, form the key.
    """
    turned = points.astype(np.int64).T.copy()
    dimensions = len(turned)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dimensions):
            high = (turned[i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (turned[0] ^ turned[i]) & below)
            turned[0] ^= np.where(high, below, swapped)
            turned[i] ^= swapped
    keys = np.zeros(points.shape[0], np.int64)
    parity = np.zeros(points.shape[0], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            parity ^= turned[i] >> bit & 1
            keys = keys << 1 | parity
    return keys


def _keys(centre: list[float], spread: list[float]):
    @F.pandas_udf("long")
    def key(x: pd.DataFrame) -> pd.Series:
        steps = (x.to_numpy() - centre) / spread
        return pd.Series(hilbert_keys(np.clip((steps / 6 + 0.5) * 2**BITS, 0, 2**BITS - 1), BITS))
    return key


def _cut(length: int, total: int, with_ids: bool):
    full = total // length
    tail = [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if total % length >> bit & 1]
    tail_ends = full * length + np.cumsum([0, *tail])

    def run(batches):
        for batch in batches:
            pieces = []
            for doc_id, n, start, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "start", "tokens"))):
                ids = np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32).astype("<u4")
                done = 0
                while done < n:
                    at = start + done
                    if at < full * length:
                        sequence, first, end = at // length, at // length * length, (at // length + 1) * length
                    else:
                        k = int(np.searchsorted(tail_ends, at, side="right")) - 1
                        sequence, first, end = full + k, int(tail_ends[k]), int(tail_ends[k + 1])
                    size = min(n - done, end - at)
                    piece = ids[done:done + size]
                    pieces.append((doc_id, done, size, zlib.crc32(piece.tobytes()), n, sequence, at - first)
                                  + ((piece.tolist(),) if with_ids else ()))
                    done += size
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            columns = list(zip(*pieces)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[*PIECE, *["token_ids"] * with_ids])
    return run


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, vocabulary_dir: str | None = None, length: int = 1024, end_id: int = 0,
         with_ids: bool = False, period: Column | None = None) -> DataFrame:
    """Cut the documents' tokens into sequences of ``length``, in the order of a Hilbert curve.

    Each document's tokens are projected by fixed random signs to a few numbers;
    the curve through these brings similar documents together.  Documents follow
    each other without gaps and are cut where a sequence is full.  Only what is left
    at the very end doesn't fill a sequence; it goes to shorter ones whose lengths
    are powers of two, which need no padding.

    Where documents have to be trained on in a given order, ``period`` numbers the
    stretches of training: earlier ones fill earlier sequences, and the curve orders
    the documents within each.

    Returns one row per piece: ``doc_id, start`` and ``length`` (in the
    document's ids), ``ids_crc32, doc_tokens, sequence_id, offset`` and, with
    ``with_ids``, ``token_ids``.  Every document ends with ``end_id``, so null and
    empty texts have one token.  Repeated rows are packed separately; an empty
    table gives no rows.  ``vocabulary_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    with open(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    tokens = stored(docs.select("doc_id", "text", (F.lit(0) if period is None else period).cast("int").alias("period")).mapInArrow(
        _tokenise(vocabulary, end_id),
        "row long, doc_id long, doc_tokens long, period int, tokens binary, " + ", ".join(f"{x} double" for x in axes)), "tokens")
    total, *seen = tokens.agg(F.sum("doc_tokens"), *[F.avg(x) for x in axes], *[F.stddev_pop(x) for x in axes]).first()
    centre, spread = [x or 0.0 for x in seen[:DIMENSIONS]], [x or 1.0 for x in seen[DIMENSIONS:]]
    placed = stored(tokens.select("row", "doc_tokens", "period", _keys(centre, spread)(F.struct(*axes)).alias("curve")), "curve")
    starts = with_running_totals(placed, ["period", "curve", "row"], {"start": "doc_tokens"}).select("row", "start")
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (tokens.select("row", "doc_id", "doc_tokens", "tokens").join(starts, "row")
            .mapInArrow(_cut(length, total or 0, with_ids), kinds + ", token_ids array<int>" * with_ids))
