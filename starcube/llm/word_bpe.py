"""BPE encoding and decoding of lower-cased words, merged many words at a time.

The vocabulary marks the end of a word and drops white space. The words that a
batch of texts brings anew lie in one flat array of symbols. In every round,
each word merges its adjacent pair of the lowest rank, wherever it occurs;
ranks are found by binary search over the sorted keys of all pairs. A word
without such a pair is done and leaves the array.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from starcube.llm.batches import portions

BATCH_BYTES = 2_000_000
#: Encoded words that a task remembers before it starts anew. Affects speed and memory only.
REMEMBERED_WORDS = 300_000
NO_PAIR = np.iinfo(np.int32).max
#: Letters, digits and signs that every Unicode version of the last decade classes alike.
SETTLED = regex.compile(r"[\0-ԧḀ-ỿ -‧ぁ-ゖァ-ヺ一-鿌가-힣]*")


@dataclass(frozen=True)
class Vocabulary:
    """A word BPE vocabulary. ``inner`` and ``final`` hold the symbol of each byte within and at the end of a word.

    ``pairs`` are the sorted keys of all pairs of symbols that merge, ``ranks``
    their ranks, and ``merged`` gives the symbol that each rank makes.
    """

    source: str
    pieces: list[str]
    special: dict[str, int]
    inner: np.ndarray
    final: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``NO_PAIR``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_PAIR)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file with byte-level symbols and a mark at word ends.

    A round merges all occurrences of a pair at once. That gives the ids of one
    merge after another only if every piece is made by one merge, after those
    of its parts, so any other vocabulary is refused.
    """
    with open(path, encoding="utf-8") as file:
        source = file.read()
    parsed = json.loads(source)
    ids, end = parsed["model"]["vocab"], parsed["model"]["end_of_word_suffix"]
    merges = [tuple(m) for m in parsed["model"]["merges"]]
    made = {a + b: rank for rank, (a, b) in enumerate(merges)}
    if len(made) < len(merges) or any(max(made.get(a, -1), made.get(b, -1)) > rank for rank, (a, b) in enumerate(merges)):
        raise ValueError("a piece is made by several merges, or before its parts")
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    pieces = [""] * (1 + max([*ids.values(), *special.values()]))
    for piece, i in (ids | special).items():
        pieces[i] = piece
    # Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    sign = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        source, pieces, special,
        inner=np.array([ids[sign[b]] for b in range(256)], np.int32),
        final=np.array([ids[sign[b] + end] for b in range(256)], np.int32),
        pairs=keys[order], ranks=order.astype(np.int32), merged=np.array([ids[a + b] for a, b in merges], np.int32),
    )


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of each word (not empty) as little-endian unsigned 32-bit numbers."""
    data, sizes = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    last = np.cumsum(sizes) - 1
    ids = vocabulary.inner[data]
    ids[last] = vocabulary.final[data[last]]
    ranks = np.append(vocabulary.rank(ids[:-1], ids[1:]), NO_PAIR)
    ranks[last] = NO_PAIR
    done = []
    while len(ids):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
        if lowest.max() == NO_PAIR or lowest.min() < NO_PAIR == lowest.max():
            closed = lowest == NO_PAIR
            done.append((word[closed], ids[closed]))
            word, ids, ranks, lowest = (x[~closed] for x in (word, ids, ranks, lowest))
        hits = np.flatnonzero(ranks == lowest)
        # Pairs overlap only in a run of one symbol: there, every other pair from the left merges.
        place = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, place, 0))
        hits = hits[(place - run) % 2 == 0]
        ids[hits] = vocabulary.merged[ranks[hits]]
        word, ids, ranks = (np.delete(x, hits + 1) for x in (word, ids, ranks))
        hits -= np.arange(len(hits))
        for at in (hits, hits[hits > 0] - 1):
            after = np.minimum(at + 1, len(ids) - 1)
            ranks[at] = np.where((word[at] == word[after]) & (at < after), vocabulary.rank(ids[at], ids[after]), NO_PAIR)
    word, ids = (np.concatenate(x) for x in zip(*done))
    packed = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
    ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
    return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def word_splitter(source: str) -> Callable[[str], list[str]]:
    """A function that splits a text into its normalised words.

    Texts with characters that Unicode versions class differently are split by
    the tokenizer library itself, so that its version decides.
    """
    tokenizer = Tokenizer.from_str(source)
    pattern = json.loads(source)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    ours, theirs = regex.compile(pattern), pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def split(text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            # lower() has a form of its own for a sigma at a word's end; the tokenizer has not.
            return ours.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return [word for word, _ in theirs.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    return split


def add_column(documents: DataFrame, name: str, kind: BinaryType | StringType, values: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.Array]]]) -> DataFrame:
    """``documents`` with column ``name``, which takes the place of an earlier one, computed batch by batch."""
    fields = [f for f in documents.schema.fields if f.name != name]
    kept = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in values(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], names=[*kept, name])

    return documents.mapInArrow(run, StructType(fields).add(name, kind))


def encode(documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text", out: str = "ids") -> DataFrame:
    """``documents`` with the token ids of each whole text in the binary column ``out``, 4 little-endian bytes each.

    A null or empty text has none. The strings of special tokens in a text
    become those tokens, as in the tokenizer library. A column named ``out`` is
    replaced.
    """

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        split = word_splitter(vocabulary.source)
        special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        marks = {mark: i.to_bytes(4, "little") for mark, i in vocabulary.special.items()}
        known: dict[str, bytes] = {}
        for part in portions(batches, text_col, BATCH_BYTES):
            # Each text is a list of stretches: the words between special tokens, and these tokens.
            texts = []
            for text in part.column(text_col).to_pylist():
                stretches = special.split(text or "") if special else [text or ""]
                texts.append([marks[s] if i % 2 else split(s) for i, s in enumerate(stretches)])
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list({w for text in texts for words in text[::2] for w in words}.difference(known))
            if new:
                known.update(zip(new, merge_words([w.encode() for w in new], vocabulary)))
            ids = [b"".join([s if i % 2 else b"".join(map(known.__getitem__, s)) for i, s in enumerate(text)]) for text in texts]
            yield part, pa.array(ids, pa.binary())

    return add_column(documents, out, BinaryType(), values)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the pieces of its ids in the text column ``out``, parted by spaces as the tokenizer library does.

    The vocabulary has no decoder of its own, so pieces keep their marks of word
    ends. Null and empty ids give an empty text; ids outside the vocabulary
    give nothing. A column named ``out`` is replaced.
    """
    pieces = vocabulary.pieces

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for part in portions(batches, ids_col, BATCH_BYTES):
            texts = []
            for packed in part.column(ids_col).to_pylist():
                ids = np.frombuffer(packed or b"", "<u4")
                texts.append(" ".join(map(pieces.__getitem__, ids[ids < len(pieces)].tolist())))
            yield part, pa.array(texts, pa.string())

    return add_column(encoded, out, StringType(), values)
