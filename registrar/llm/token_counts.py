"""Counting the tokens of texts by byte-pair merging, without making token ids.

A word starts as one symbol per byte. The adjacent pair with the lowest merge
rank is taken from a heap and merged in a linked list of symbols, until no
known pair is left. The count is the number of initial symbols less the
merges. A word of n bytes takes O(n log n) steps, so long unbroken strings
cost no more per byte than short words.
"""

from __future__ import annotations

import functools
import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrar.llm.encoding import WordMemo, share_tokenizer
from registrar.llm.inputs import read


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain when all known pairs are merged, lowest rank first."""
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    heap = [
        (rank, at)
        for at, pair in enumerate(zip(symbols, symbols[1:]))
        if (rank := ranks.get(pair)) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        rank, left = heappop(heap)
        right = after[left]
        # A pair that an earlier merge has changed no longer has this rank.
        if right == end or ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = ""
        merges += 1
        follower = after[left] = after[right]
        if follower < end:
            before[follower] = left
            if (rank := ranks.get((symbols[left], symbols[follower]))) is not None:
                heappush(heap, (rank, left))
        leader = before[left]
        if leader >= 0 and (rank := ranks.get((symbols[leader], symbols[left]))) is not None:
            heappush(heap, (rank, leader))
    return end - merges


class TokenCounter:
    """Token counts under a byte-level pair vocabulary in the tokenizers JSON format."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        added = [token["content"] for token in settings["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.memo = WordMemo(self._count)

    def _count(self, part: str) -> int:
        return sum(merged_length(list(word), self.ranks) for word, _ in self.split(part))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        # An added token inside a text counts as one and separates its neighbours.
        stretches = self.added.split(text) if self.added else [text]
        return len(stretches) - 1 + sum(sum(self.memo.parts(s)) for s in stretches if s)


@functools.lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def n_tokens(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """The token count of ``text``; null and empty texts have none."""
    definition = share_tokenizer(spark, tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(definition.value)
        return pa.array([counter(t.as_py()) for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Size of every text and whether it has more than ``limit`` tokens.

    Takes ``doc_id`` and ``text`` and ignores other columns. One row per input
    row, repeated and null ids included; a null text counts as empty.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(docs.sparkSession, F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over 512 tokens."""
    return count_tokens(read(spark, data_dir, "documents"))
