"""BPE encoding and decoding with a deterministic automaton built from the merge list.

The automaton reads tokens: its state is the last token read, and it accepts exactly those token
sequences that BPE produces. It starts with one state from which every symbol leads on, and each
merge (u, v) -> w, in order, adds one gadget:

- the arc v is removed from the state of u, because BPE would have merged the two;
- wherever an arc u leads on to v, a parallel arc w is added;
- the new state of w has the arcs that the state of v had until then.

A gadget is stored as what it removed and what it copied, and an arc is looked up by following
the copies back; answers are kept in a transition table. Every prefix of a word has exactly one
accepted path, so the walk over a word never has to weigh alternatives: a position that leads
nowhere is marked and not entered again, which keeps the walk linear in the word's length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from orderlens.llm.columns import table, text_or_empty
from orderlens.llm.tokenizer_files import read_tokenizer

#: Arcs that the transition table keeps, and words that one generation of the cache keeps.
TABLE_ARCS = 1_000_000
CACHE_WORDS = 250_000
#: Texts whose output is handed to Spark at once.
ROWS_OUT = 256
#: Control characters that Python takes for white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class MergeAutomaton:
    """The automaton of one merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], word_end: str = "") -> None:
        self.ids, self.word_end = vocab, word_end
        self.reach: dict[str, int] = {}  # the longest token that starts with these three symbols
        for token in vocab:
            token = token.removesuffix(word_end) if word_end else token
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        size = max(vocab.values(), default=-1) + 1
        self.size, self.born = size, [-1] * size
        self.copied: list[tuple[int, int]] = [(-1, -1)] * size
        self.removed: dict[int, int] = {}
        self.table: dict[int, bool] = {}
        for time, (left, right) in enumerate(merges):
            u, v, w = vocab[left], vocab[right], vocab[left + right]
            if self.born[w] < 0 and self._arc(u, v, time):
                self.removed[u * size + v] = time
                self.born[w], self.copied[w] = time, (u, v)

    def _arc(self, state: int, token: int, before: int) -> bool:
        """Whether `token` could follow `state` before the merge number `before`."""
        while True:
            if self.removed.get(state * self.size + token, before) < before:
                return False
            made, read = self.born[state], self.born[token]
            if made < 0 and read < 0:
                return True
            if made > read:  # the state was copied from that of its right part
                before, state = min(before, made), self.copied[state][1]
            else:  # the arc was laid beside that of its left part, after the removal
                before, token = min(before, read + 1), self.copied[token][0]

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has the arc `token` in `state`."""
        key = state * self.size + token
        known = self.table.get(key)
        if known is None:
            if len(self.table) >= TABLE_ARCS:
                self.table.clear()
            known = self.table[key] = self._arc(state, token, len(self.born) + len(self.removed))
        return known

    def encode(self, word: str) -> list[int]:
        """The token ids of one pre-split word."""
        n, ids, end_mark = len(word), self.ids, self.word_end
        dead, path, at, reach = bytearray(n + 1), [], 0, self.reach
        size = min(n, reach.get(word[:3], 2))
        while at < n:
            while size:
                end = at + size
                token = ids.get(word[at:end] if end < n else word[at:] + end_mark)
                if token is not None and not dead[end] and (not path or self.follows(path[-1][0], token)):
                    path.append((token, at))
                    at, size = end, min(n - end, reach.get(word[end : end + 3], 2))
                    break
                size -= 1
            else:
                if not path:
                    raise ValueError(f"no token sequence spells {word!r}")
                dead[at] = 1
                back = path.pop()[1]
                at, size = back, at - back - 1
        return [token for token, _ in path]


class WordCodec:
    """Encodes and decodes whole texts as the tokenizer library does for a word-end BPE model."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str
        self.pre_split = library.pre_tokenizer.pre_tokenize_str
        self.automaton = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        added = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.special = added
        self.special_split = re.compile(f"({'|'.join(map(re.escape, added))})" if added else r"((?!))")
        self.labels = {i: label for label, i in (model["vocab"] | added).items()}
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _encode_run(self, run: str) -> bytes:
        ids = array("I")
        for part in self.special_split.split(run):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.pre_split(self.normalize(part)):
                    ids.extend(self.automaton.encode(word))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian 32-bit integers.

        The tokenizer drops white space and no token spans it, so each run of other characters
        is encoded by itself and remembered.
        """
        if SEPARATORS.search(text):
            return self._encode_run(text)
        runs = text.split()
        coded = list(map(self.young.get, runs))
        if None in coded:
            for i, known in enumerate(coded):
                if known is None:
                    run = runs[i]
                    coded[i] = self.young.get(run) or self.old.get(run) or self._encode_run(run)
                    self.young[run] = coded[i]
                    if len(self.young) >= CACHE_WORDS:
                        self.young, self.old = {}, self.young
        return b"".join(coded)

    def decode(self, ids: bytes) -> str:
        """The arc labels of `ids`, joined as the library joins them for a model without decoder."""
        return " ".join(map(self.labels.__getitem__, array("I", ids)))


#: The codec of this Python worker, kept between tasks.
_kept: dict[str, WordCodec] = {}


def _codec(definition: str) -> WordCodec:
    if definition not in _kept:
        _kept.clear()
        _kept[definition] = WordCodec(definition)
    return _kept[definition]


def encode_texts(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids and decoded text of every whole text.

    Returns `id_col`, token_ids (binary: little-endian unsigned 32-bit integers) and decoded,
    one row per input row. A NULL text counts as empty and has no ids, a NULL id is kept,
    repeated rows stay, other columns are ignored, and an empty table gives an empty result.
    """
    definition = read_tokenizer("word_bpe_49k.json", tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = [codec.encode(t.as_py()) for t in part["text_to_encode"]]
                decoded = [codec.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], schema=out
                )

    chosen = docs.select(F.col(id_col), text_or_empty(text_col).alias("text_to_encode"))
    schema = T.StructType(
        [
            chosen.schema[id_col],
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("decoded", T.StringType()),
        ]
    )
    out = to_arrow_schema(schema)
    return chosen.mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, to compare two encoders' output."""
    coded = encode_texts(table(spark, root, "documents"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
