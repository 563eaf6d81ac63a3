"""Byte-pair encoding and decoding with a tokenizer file, exact for texts of any length.

Long texts are cut into pieces, wherever the cuts fall, and the pieces are encoded in
parallel. Halves are then joined like a tree: around each cut a window is encoded again and
grows until it agrees with the tokens on its left and on its right, which proves that the
joined tokens are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordsmith.llm.common import whole_text

#: Words that are remembered, and characters of the longest one.
WORDS, LONGEST = 700_000, 64
#: ASCII white space.
SPACE = " \t\n\v\f\r"
#: Characters on each side of a cut that the first window has. A token that the tokenizer
#: finds as a whole, such as an end-of-text mark, must fit in half of it.
REACH = 64


def _split(text: str) -> list[str]:
    """Words between single characters of ASCII white space; empty ones keep the places."""
    for space in SPACE[1:]:
        text = text.replace(space, " ")
    return text.split(" ")


class Tokens(NamedTuple):
    """Token ids, and where in the text each begins and ends."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Words(dict):
    """Remembers what a function gives for each word, up to a number of words."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS:
            self.clear()
        found = self.encode(word)
        if len(word) <= LONGEST:
            self[word] = found
        return found


class Encoder:
    """A tokenizer that encodes each distinct word once.

    Words are split at ASCII white space. Where the given tokenizer has tokens that cross
    it, texts are encoded as a whole instead.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known = _Words(lambda word: self._ids(word).tobytes())
        probe = "a b\n\nc  d. 1 2\t3"
        self.by_word = self._ids(probe).tolist() == [i for w in probe.split() for i in self._ids(w).tolist()]
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(size)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _whole(self, text: str) -> Tokens:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        return Tokens(np.array(found.ids, np.int32), spans[:, 0], spans[:, 1])

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text that needs no cutting."""
        if not self.by_word:
            return self._ids(text)
        return np.frombuffer(b"".join(map(self.known.__getitem__, _split(text))), np.int32)

    def join(self, one_text: str, one: np.ndarray, other_text: str, other: np.ndarray) -> np.ndarray:
        """Token ids of the joined text from those of its halves.

        Only what lies between the white space before and after the cut can change; a text
        without white space is one such stretch."""
        start, stop = 0, len(other_text)
        if self.by_word:
            start = max(one_text.rfind(c, 0, -REACH) for c in SPACE) + 1 if len(one_text) > REACH else 0
            stop = min((k for c in SPACE if (k := other_text.find(c, REACH)) >= 0), default=stop)
        left, right = self._whole(one_text[start:]), self._whole(other_text[:stop])
        middle = self._join_stretch(one_text[start:], left, other_text[:stop], right)
        return np.concatenate([one[:len(one) - len(left.ids)], middle.ids, other[len(right.ids):]])

    def _join_stretch(self, one_text: str, one: Tokens, other_text: str, other: Tokens) -> Tokens:
        cut, reach = len(one_text), REACH
        other = Tokens(other.ids, other.starts + cut, other.ends + cut)
        while True:
            # The window begins and ends where tokens do, or with the text.
            first = int(np.searchsorted(one.starts, cut - reach, "right")) - 1
            last = int(np.searchsorted(other.ends, cut + reach, "left"))
            begin = int(one.starts[first]) if first > 0 else 0
            end = int(other.ends[last]) if last < len(other.ends) - 1 else cut + len(other_text)
            window = self._whole(one_text[begin:] + other_text[:end - cut])
            window = Tokens(window.ids, window.starts + begin, window.ends + begin)
            left = (0, 0) if begin == 0 else _agreed(one, window, begin, cut - reach // 2)
            right = (len(other.ids), len(window.ids)) if end == cut + len(other_text) else _agreed(other, window, cut, end, True)
            if left and right:
                parts = [(one, slice(0, left[0])), (window, slice(left[1], right[1])), (other, slice(right[0], None))]
                return Tokens(*(np.concatenate([getattr(t, name)[s] for t, s in parts]) for name in Tokens._fields))
            reach *= 2

    def join_tree(self, texts: list[str], tokens: list[np.ndarray]) -> np.ndarray:
        """Joins neighbours, then pairs of those, until one is left."""
        while len(texts) > 1:
            pairs = range(0, len(texts) - 1, 2)
            joined = [self.join(texts[k], tokens[k], texts[k + 1], tokens[k + 1]) for k in pairs]
            rest = slice(len(texts) - len(texts) % 2, None)
            tokens = joined + tokens[rest]
            texts = [texts[k] + texts[k + 1] for k in pairs] + texts[rest]
        return tokens[0]

    def pack(self, ids: np.ndarray) -> bytes:
        """The ids in as few bytes as the vocabulary allows."""
        return ids.astype(np.uint16 if len(self.pieces) <= 1 << 16 else np.int32).tobytes()

    def unpack(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.uint16 if len(self.pieces) <= 1 << 16 else np.int32).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


def _agreed(half: Tokens, window: Tokens, begin: int, end: int, last: bool = False) -> tuple[int, int] | None:
    """Places right after a token that `half` and `window` share between two characters:
    the last such token on the left of a cut, the first on its right."""
    ours = np.flatnonzero((half.starts >= begin) & (half.ends <= end) & (half.ends > half.starts))
    ends = {(int(s), int(e), int(i)): k for k, (i, s, e) in enumerate(zip(*window))}
    for k in ours if last else ours[::-1]:
        same = ends.get((int(half.starts[k]), int(half.ends[k]), int(half.ids[k])))
        # A character may give several tokens with the same place: stop only after all.
        if same is None or (k + 1 < len(half.ids) and half.starts[k + 1] < half.ends[k]):
            continue
        if same + 1 < len(window.ids) and window.starts[same + 1] < window.ends[same]:
            continue
        return int(k) + 1, same + 1
    return None


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.array([], np.int32), *rows])))


def _both_ways(keys: pa.Array, ids: list[np.ndarray], encoder: Encoder) -> pa.RecordBatch:
    texts = pa.array(map(encoder.decode, ids), pa.string())
    return pa.RecordBatch.from_arrays([keys, _lists(ids), texts], names=["id", "ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                     piece: int = 16384, rows: int = 256) -> DataFrame:
    """Encodes every whole text and decodes it again.

    `tokenizer` is the path of a tokenizer file of the `tokenizers` library, readable by the
    driver. Returns one row per row of `docs`: the id, `ids` (token ids, as the library
    gives them without added special tokens) and `decoded`, the text of those ids. A
    missing text counts as empty and has no tokens.

    Texts of more than `piece` characters are cut into pieces that any task may encode.
    Only the tokens of one text must fit in a task.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(doc_id).alias("id"), whole_text(docs[text]).alias("text"))
    is_long = F.length("text") > piece
    key = f"id {docs.schema['id'].dataType.simpleString()}"

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                yield _both_ways(batch.column(0), [encoder.ids(t) for t in batch.column(1).to_pylist()], encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            ids = pa.array([encoder.pack(encoder.ids(t.as_py())) for t in batch.column("part")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    def join(pieces: pa.Table) -> pa.Table:
        encoder = _encoder(content.value)
        pieces = pieces.sort_by("place")
        # Rows that repeat both id and text are in one group, which has each place as often.
        copies = sum(p == 0 for p in pieces["place"].to_pylist())
        texts, packed = (pieces[c].to_pylist()[::copies] for c in ("part", "ids"))
        ids = encoder.join_tree(texts, [encoder.unpack(p) for p in packed])
        return pa.Table.from_batches([_both_ways(pieces["id"][:copies].combine_chunks(), [ids] * copies, encoder)])

    whole = docs.where(~is_long).mapInArrow(short, f"{key}, ids array<int>, decoded string")
    # One pass cuts a text; only its pieces are copied to rows.
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece}}}"), F.lit(0))
    parts = (docs.where(is_long).select("id", F.xxhash64("text").alias("print"), F.posexplode(pieces).alias("place", "part"))
             .select("id", "print", F.col("place").cast("long").alias("place"), "part").repartition("id", "print", "place"))
    encoded = parts.mapInArrow(encode, f"{key}, print long, place long, part string, ids binary")
    joined = encoded.groupBy("id", "print").applyInArrow(join, f"{key}, ids array<int>, decoded string")
    return whole.unionByName(joined).withColumnRenamed("id", doc_id)
