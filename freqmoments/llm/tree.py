"""Encoding of long texts in parts, joined as a tree.

A BPE token sequence is right exactly when every two neighbours in it are, so two
encoded parts may be joined through a window around the seam as soon as the
window's tokens meet a token of either part: same characters, same id. The
window doubles until both sides agree or it covers them whole.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freqmoments.llm import tokens

#: Characters in one part of a long text.
PART = 32_768
#: Characters that the first window takes from either side of a seam.
WINDOW = 24


class Encoded(NamedTuple):
    """A text with its ids and the characters from `start` to `end` of each."""

    text: str
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray


def encode_part(tokenizer: Tokenizer, text: str) -> Encoded:
    found = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(found.offsets, np.int32).reshape(-1, 2)
    return Encoded(text, np.array(found.ids, np.int32), spans[:, 0], spans[:, 1])


def join(tokenizer: Tokenizer, left: Encoded, right: Encoded, width: int = WINDOW) -> Encoded:
    """The encoding of both texts in a row."""
    seam, text = len(left.text), left.text + right.text
    while True:
        low, high = 0, len(text)
        # Start at a token of the left part, end at one of the right part.
        if seam > width and len(left.ids):
            first = np.searchsorted(left.start, seam - width)
            low = int(left.start[min(first, len(left.ids) - 1)])
        if len(right.text) > width and len(right.ids):
            last = np.searchsorted(right.end, width)
            high = seam + int(right.end[min(last, len(right.ids) - 1)])
        window = encode_part(tokenizer, text[low:high])
        start, end = window.start + low, window.end + low
        a, b = (0, 0), (len(window.ids), len(right.ids))
        if low:
            a = meeting(window.ids, start, end, end < seam, left, 0, text)
        if high < len(text):
            b = meeting(window.ids, start, end, start > seam, right, seam, text)
        if a and b and a[0] <= b[0]:
            break
        width *= 2
    return Encoded(
        text,
        np.concatenate((left.ids[: a[1]], window.ids[a[0] : b[0]], right.ids[b[1] :])),
        np.concatenate((left.start[: a[1]], start[a[0] : b[0]], right.start[b[1] :] + seam)),
        np.concatenate((left.end[: a[1]], end[a[0] : b[0]], right.end[b[1] :] + seam)),
    )


def meeting(
    ids: np.ndarray, start: np.ndarray, end: np.ndarray, allowed: np.ndarray, part: Encoded, shift: int, text: str
) -> tuple[int, int] | None:
    """Positions, in the window and in the part, of a token that both have.

    It is the one nearest the seam that doesn't touch it. Tokens that share a
    character with a neighbour, or stand beside a combining mark, don't count:
    what they hold may depend on text beyond them.
    """
    at = np.minimum(np.searchsorted(part.start, start - shift), len(part.ids) - 1)
    same = allowed & (part.ids[at] == ids) & (part.start[at] + shift == start) & (part.end[at] + shift == end)
    found = np.flatnonzero(same)
    for i in found if shift else found[::-1]:
        clean = (i == 0 or end[i - 1] <= start[i]) and (i + 1 == len(ids) or end[i] <= start[i + 1])
        beside = text[start[i] : start[i] + 1] + text[end[i] : end[i] + 1]
        if clean and not any(map(unicodedata.combining, beside)):
            return int(i), int(at[i])
    return None


def join_all(tokenizer: Tokenizer, parts: list[Encoded]) -> Encoded:
    """Joins neighbours, then neighbours of what came out, up to one encoding."""
    while len(parts) > 1:
        pairs = [join(tokenizer, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def halves(text: str, size: int = PART) -> list[str]:
    """`text` halved again and again until no part is longer than `size`."""
    if len(text) <= size:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], size) + halves(text[middle:], size)


def decode(path: str, ids: bytes) -> str:
    """The text that the vocabulary file at `path` gives back, special tokens included."""
    return tokens.load(path).decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def in_steps(batches: Iterator[pd.Series], characters: int = 1_000_000) -> Iterator[pd.Series]:
    """The texts in runs of about so many characters: what is made of one run stays small."""
    for texts in batches:
        sizes = texts.str.len().fillna(0).cumsum() // characters
        yield from (some for _, some in texts.groupby(sizes.to_numpy()))


def encode_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", size: int = PART) -> DataFrame:
    """Per row of `docs`: its `key`, `ids` (binary: its token ids by the vocabulary file at
    `path`, as little-endian unsigned 32-bit integers) and `decoded`, the text they give back.

    Texts of up to `size` characters are encoded where they are. Longer ones are
    dealt out in parts, encoded in parallel and joined per row. Null and empty
    texts have no ids. Repeated rows and null keys stay. Other columns of `docs`
    are neither read nor returned.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    long = F.coalesce(F.length("text") > size, F.lit(False))

    @F.pandas_udf("ids binary, decoded string")
    def encode_whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_steps(batches):
            ids = [tokens.encoder(path).encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [decode(path, i) for i in ids]})

    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_steps(batches):
            yield texts.map(lambda t: halves(t, size))

    @F.pandas_udf("ids binary, start binary, end binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_steps(batches):
            coded = [encode_part(tokens.load(path), t)[1:] for t in texts]
            yield pd.DataFrame([[a.astype("<i4").tobytes() for a in c] for c in coded], columns=["ids", "start", "end"])

    def join_row(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        columns = (rows[c].map(lambda b: np.frombuffer(b, "<i4")) for c in ("ids", "start", "end"))
        ids = join_all(tokens.load(path), list(map(Encoded, rows["text"], *columns))).ids.astype("<u4").tobytes()
        return pd.DataFrame({"key": rows["key"].iloc[:1], "ids": [ids], "decoded": decode(path, ids)})

    short = docs.where(~long).select("key", encode_whole("text").alias("coded")).select("key", "coded.*")
    parts = (
        docs.where(long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("key", "row", F.posexplode(cut("text")).alias("part", "text"))
        .repartition("row", "part")
        .select("key", "row", "part", "text", encode("text").alias("coded"))
        .select("key", "row", "part", "text", "coded.*")
    )
    joined = parts.groupBy("row").applyInPandas(join_row, short.schema)
    return short.unionByName(joined).withColumnRenamed("key", key)
