"""Token counts per document, with a shared table of frequent pre-tokens and a cache in each worker.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes each one by
itself, so a text's token count is the sum over its pre-tokens. Most pre-tokens of a text are
frequent ones. Their lengths are looked up in a compact table that every task receives; the
vocabulary bounds its size. The others are encoded once and kept in a bounded cache of the
Python worker. Documents never leave their partition: there is no shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.columns import table, text_or_empty
from orderlens.llm.tokenizer_files import read_tokenizer

#: The split pattern of the byte-level tokenizer.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Pre-tokens that one generation of a worker's cache holds.
CACHE_ENTRIES = 250_000


@lru_cache(maxsize=1)
def unsettled_characters() -> re.Pattern:
    """Matches a character that Unicode versions may class differently.

    The split pattern depends on character classes, and Python and the tokenizer library
    follow different Unicode versions. Characters that an old version already knew, with
    the class they have today, are settled.
    """
    old = unicodedata.ucd_3_2_0
    settled, start = [], None
    for code in range(0x110001):
        char = chr(code) if code < 0x110000 else "\ud800"
        kind = old.category(char)
        same = kind[0] == unicodedata.category(char)[0] and kind not in ("Cn", "Cs")
        if same and not 0x1C <= code <= 0x1F:
            start = code if start is None else start
        elif start is not None:
            settled.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return re.compile(f"[^{''.join(settled)}]")


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary holds as entries of their own.

    A BPE vocabulary is the list of the most frequent pieces of a large corpus, so it names
    the frequent pre-tokens without a pass over the documents.
    """
    entries = [tokenizer.decode([i]) for i in sorted(tokenizer.get_vocab().values())]
    whole = [x for x in entries if "�" not in x and PRE_TOKEN.findall(x) == [x]]
    encoded = tokenizer.encode_batch(whole, add_special_tokens=False)
    return {piece: len(e) for piece, e in zip(whole, encoded, strict=True)}


class TokenCounter:
    """Counts tokens as the tokenizer library does, remembering pre-tokens it has encoded."""

    def __init__(self, definition: str, frequent: dict[str, int]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.frequent, self.young, self.old = frequent, {}, {}

    def count(self, text: str) -> int:
        """The tokens of `text`; special strings count as one token each."""
        if unsettled_characters().search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        total = len(self.special.findall(text))
        for part in self.special.split(text) if total else (text,):
            pieces = PRE_TOKEN.findall(part)
            lengths = list(map(self.frequent.get, pieces))
            rare = [p for p, n in zip(pieces, lengths, strict=True) if n is None]
            total += sum(filter(None, lengths)) + self._rare(rare)
        return total

    def _rare(self, pieces: list[str]) -> int:
        new = {p for p in pieces if p not in self.young}
        if missing := [p for p in new if p not in self.old]:
            encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            self.young.update(zip(missing, map(len, encoded), strict=True))
        self.young.update((p, self.old[p]) for p in new if p in self.old)
        total = sum(map(self.young.__getitem__, pieces))
        if len(self.young) > CACHE_ENTRIES:
            self.young, self.old = {}, self.young
        return total


#: The counter of this Python worker, kept between tasks.
_kept: dict[str, TokenCounter] = {}


def _counter(definition: str, frequent: dict[str, int]) -> TokenCounter:
    if definition not in _kept:
        _kept.clear()
        _kept[definition] = TokenCounter(definition, frequent)
    return _kept[definition]


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text.

    Returns `id_col`, n_bytes (UTF-8) and n_tokens, one row per input row. A NULL text counts
    as empty (0 and 0), a NULL id is kept, repeated rows are counted each, and other columns
    are ignored. An empty table gives an empty result.
    """
    definition = read_tokenizer("byte_bpe_50k.json", tokenizer_file)
    frequent = frequent_lengths(Tokenizer.from_str(definition))
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = text_or_empty(text_col)
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, root: str, context_tokens: int = 1024) -> DataFrame:
    """Tokens per document, and whether it is longer than a context window of `context_tokens`."""
    counted = count_tokens(table(spark, root, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context_tokens)
