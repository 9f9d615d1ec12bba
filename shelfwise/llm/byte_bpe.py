"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

A text longer than a chunk is cut where pre-tokens resynchronise: two
pre-tokenisations of an overlap, begun one character apart, are compared, and
the text is stitched at the first boundary that both have between characters that
no pre-token holds side by side. The chunks' ids put in order are therefore
exactly the ids of the whole text. Chunks are dealt to all tasks.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def parted(before: str, after: str) -> bool:
    """Whether no pre-token can hold two characters side by side.

    A letter, a number and another sign never share one, but for an apostrophe
    before a letter; white space only begins one.
    """
    if before.isspace() or after.isspace():
        return not before.isspace()
    kinds = [next((k for k in "LN" if regex.match(rf"\p{{{k}}}", c)), "") for c in (before, after)]
    return kinds[0] != kinds[1] and (before, kinds[1]) != ("'", "L")


def resynchronised(text: str, start: int, overlap: int) -> int:
    """First place from ``start`` on where pre-tokens begun at two places agree; the text's end if there is none."""
    while start < len(text):
        window = text[start:start + overlap]
        # The last pre-token of a window may go on behind it.
        one, two = ([m.end() + shift for m in regex.finditer(PATTERN, window[shift:])][:-1] for shift in (0, 1))
        other = set(two)
        for end in one:
            if end in other and parted(window[end - 1], window[end]):
                return start + end
        if start + overlap >= len(text):
            break
        overlap *= 2
    return len(text)


def chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[str]:
    """Pieces of about ``size`` characters that can be encoded apart from each other."""
    start = 0
    while start < len(text):
        end = resynchronised(text, start + size, overlap) if start + size < len(text) else len(text)
        yield text[start:end]
        start = end


def _encoder(ranks: bytes):
    shared = SparkContext.getOrCreate().broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        coder = encoding(shared.value)
        return pd.Series([np.array(coder.encode_ordinary(t or ""), "<u4").tobytes() for t in texts], dtype=object)
    return encode


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the text replaced by its token ids, as little-endian unsigned 32-bit integers.

    Every whole text is encoded without special tokens; a null text counts as
    empty and has no ids. All other columns and repeated rows stay as they are,
    except that a column named ``ids_col`` is replaced. A text is only cut between
    pre-tokens, so a run of letters without an end stays in one piece.
    """
    encode = _encoder(ranks)
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]
    is_long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).select(*rest, encode(F.col(text_col)).alias(ids_col))

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([list(chunks(t, chunk_chars)) for t in texts], dtype=object)

    pieces = (
        docs.where(is_long)
        .select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias(text_col), *rest).alias("rest"), cut(F.col(text_col)).alias("pieces"))
        .select("row", "rest", F.posexplode("pieces").alias("number", "piece"))
        .select("row", "number", F.when(F.col("number") == 0, F.col("rest")).alias("rest"), "piece")
        .repartition("row", "number")
        .select("row", "number", "rest", encode(F.col("piece")).alias("ids"))
    )
    whole = pieces.groupBy("row").agg(
        F.first("rest", ignorenulls=True).alias("rest"), F.array_sort(F.collect_list(F.struct("number", "ids"))).alias("parts"))
    joined = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    return short.union(whole.select(*(F.col("rest")[c].alias(c) for c in rest), joined.alias(ids_col)))


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that the ids stand for, one after another; null ids give no bytes."""
    shared = SparkContext.getOrCreate().broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        coder = encoding(shared.value)
        return pd.Series([coder.decode_bytes(np.frombuffer(r or b"", "<u4").tolist()) for r in rows], dtype=object)
    return decode(ids)
