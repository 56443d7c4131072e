"""Removal of passages that repeat across or within documents.

A window is a run of ``window`` consecutive words. Every window whose word
sequence also starts earlier (in a document with a smaller id, or earlier in
the same document) marks its words for removal.

Windows are matched by super-k-mer partitioning. Each window is represented by
its minimiser, the smallest hash among the short grams in it, so equal windows
have equal minimisers. Consecutive windows with one minimiser overlap in all
but a word, so they travel together as one packed string to the minimiser's
bucket, about three words for each word of input instead of ``window``. In the
bucket, sorting brings equal windows together; their words are then compared,
so a hash collision cannot remove text.

What keeps buckets even:

- A gram is in up to 17 of the 20-word windows around it. Grams so frequent that
  these windows could fill a bucket rank last as minimisers, so they only
  represent windows that hold nothing else. That limit is a number of windows,
  so it holds at any size of the input. A sample that grows with the input
  finds these grams; it only steers the layout, never the result.
- Windows that hold frequent grams only are dealt by their first and last gram
  in the order of hashes, not by the first alone.
- Windows with nothing else in them repeat as whole packed strings. Each task
  keeps the first of equal strings and sends the others on as plain positions,
  spread over all buckets.
- The number of buckets grows with the text, so a bucket's size does not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.llm.batches import portions, texts_of

GRAM = 4
BUCKET_BYTES = 2_500_000
BATCH_BYTES = 6_000_000
SAMPLE_DOCUMENTS = 20_000
SAMPLE_SHARE = 0.002
HEAVY_SHARE = 1e-4
MOST_HEAVY = 500_000

PACKED = "bucket long, doc_ids binary, starts binary, counts binary, runs binary"
SPANS = "doc_id long, start int, count int"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` codes; run i starts at code i."""
    if len(codes) < length:
        return np.empty(0, np.uint64)
    out, done = np.zeros(len(codes), np.uint64), 0
    power, span = codes, 1
    while True:
        if length & span:
            shifted = power[done:]
            out = out[: len(shifted)] * np.uint64(pow(int(_ODD), span, 1 << 64)) + shifted
            done += span
        if 2 * span > length:
            return mixed(out[: len(codes) - length + 1])
        power = power[:-span] * np.uint64(pow(int(_ODD), span, 1 << 64)) + power[span:]
        span *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def dealing_keys(grams: np.ndarray, width: int) -> np.ndarray:
    """What each run of ``width`` grams is dealt by: the least one, and the greatest too if all have the top bit."""
    least = sliding_minimum(grams, width)
    heavy = least >> np.uint64(63) == 1
    if heavy.any():
        greatest = ~sliding_minimum(~grams, width)
        least[heavy] = mixed(least[heavy] * _ODD + greatest[heavy])
    return least


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, computed once for each distinct word."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy()]


def pack_runs(doc_ids: np.ndarray, texts: list[bytes], window: int, heavy: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The packed runs of some documents, a row for each bucket they go to."""
    order = np.argsort(doc_ids, kind="stable")
    docs = doc_ids[order]
    split = [texts[i].split() for i in order]
    lengths = np.array([len(x) for x in split], np.int64)
    words = [w for x in split for w in x]
    del split
    if len(words) < window:
        return pa.RecordBatch.from_pylist([], pa.schema(_PACKED_ARROW))
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    owner = np.repeat(np.arange(len(docs)), lengths)
    grams = sequence_hashes(word_hashes(words), GRAM) >> np.uint64(1)
    grams |= np.isin(grams, heavy).astype(np.uint64) << np.uint64(63)
    least = dealing_keys(grams, window - GRAM + 1)
    starts = np.flatnonzero(owner[: len(least)] == owner[window - 1 :])
    if not len(starts):
        return pa.RecordBatch.from_pylist([], pa.schema(_PACKED_ARROW))
    least, owner = least[starts], owner[starts]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])
    counts = np.diff(np.r_[new, len(starts)])
    begin, owner, bucket = starts[new], owner[new], (mixed(least[new]) % np.uint64(buckets)).astype(np.int64)
    runs = [b" ".join(words[a:b]) for a, b in zip(begin.tolist(), (begin + counts + window - 1).tolist())]
    seen: dict[bytes, int] = {}
    earliest = np.fromiter((seen.setdefault(run, i) for i, run in enumerate(runs)), np.int64, len(runs))
    offset, doc = begin - first[begin], docs[owner]
    repeat = (doc[earliest] != doc) | (offset[earliest] != offset)
    same = (earliest != np.arange(len(runs))) & ~repeat
    bucket[repeat] = mixed(doc[repeat].astype(np.uint64)).astype(np.uint64) % np.uint64(buckets)
    sent = np.flatnonzero(~same)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    cuts = np.flatnonzero(np.r_[True, bucket[sent][1:] != bucket[sent][:-1]])
    press = zstandard.ZstdCompressor(level=3)
    rows = []
    for part in np.split(sent, cuts[1:]):
        text = b"\n".join(b"" if repeat[i] else runs[i] for i in part.tolist())
        rows.append((int(bucket[part[0]]), doc[part].tobytes(), offset[part].astype(np.int32).tobytes(), counts[part].astype(np.int32).tobytes(), press.compress(text)))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED_ARROW)], schema=pa.schema(_PACKED_ARROW))


_PACKED_ARROW = [pa.field("bucket", pa.int64())] + [pa.field(c, pa.binary()) for c in ("doc_ids", "starts", "counts", "runs")]


def repeated_spans(packed: pa.Table, window: int) -> pa.Table:
    """(doc_id, start, count) of the windows of one bucket that start earlier elsewhere."""
    docs = np.concatenate([np.frombuffer(x, np.int64) for x in packed.column("doc_ids").to_pylist()])
    starts, counts = (np.concatenate([np.frombuffer(x, np.int32) for x in packed.column(c).to_pylist()]) for c in ("starts", "counts"))
    unpress = zstandard.ZstdDecompressor()
    runs = [run for x in packed.column("runs").to_pylist() for run in unpress.decompress(x).split(b"\n")]
    known = np.fromiter((not run for run in runs), bool, len(runs))
    found = [(docs[known], starts[known], counts[known])]
    order = np.lexsort((starts, docs))
    order = order[~known[order]]
    if len(order):
        docs, starts, counts = docs[order], starts[order], counts[order]
        words = [w for i in order.tolist() for w in runs[i].split()]
        del runs
        codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.uint64)
        del words
        sizes = counts + window - 1
        run = np.repeat(np.arange(len(docs)), counts)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        salt = 0
        while True:
            hashes = sequence_hashes(mixed(codes + np.uint64(salt)), window)[at]
            by = np.argsort(hashes, kind="stable")
            equal = np.r_[False, hashes[by][1:] == hashes[by][:-1]]
            later, before = at[by[equal]], at[by[np.flatnonzero(equal) - 1]]
            if all((codes[later + j] == codes[before + j]).all() for j in range(window)):
                break
            salt += len(codes)  # two sequences share a hash: hash all anew
        earliest = by[np.maximum.accumulate(np.where(equal, 0, np.arange(len(by))))]
        place = starts[run] + inside
        repeated = np.zeros(len(run), bool)
        repeated[by] = (docs[run[by]] != docs[run[earliest]]) | (place[by] != place[earliest])
        hit = np.flatnonzero(repeated)
        if len(hit):
            new = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(run[hit]) != 0)])
            found.append((docs[run[hit[new]]], place[hit[new]], np.diff(np.r_[new, len(hit)])))
    doc, start, count = (np.concatenate(x) for x in zip(*found))
    return pa.table({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int32()), "count": pa.array(count, pa.int32())})


def heavy_grams(texts: DataFrame, rows: int, buckets: int, window: int) -> np.ndarray:
    """Hashes of the grams whose windows could fill one of the ``buckets``, or that make up ``HEAVY_SHARE`` of all.

    At most ``MOST_HEAVY`` are returned, the most frequent ones.
    """
    share = min(HEAVY_SHARE, 1 / (buckets * (window - GRAM + 1)))

    def count(batches):
        for part in portions(batches, "text", BATCH_BYTES):
            grams = [sequence_hashes(word_hashes(text.split()), GRAM) >> np.uint64(1) for text in texts_of(part, "text")]
            gram, k = np.unique(np.concatenate(grams or [np.empty(0, np.uint64)]), return_counts=True)
            # What all parts leave out of one gram adds up to a quarter of the limit at most.
            often = k > share * k.sum() / 4
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[gram[often].astype(np.int64), -1]), pa.array(np.r_[k[often], k.sum()])], names=["gram", "n"])

    sample = texts.sample(min(1.0, max(SAMPLE_DOCUMENTS / max(rows, 1), SAMPLE_SHARE)), seed=1)
    counts = sample.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    # Gram -1 counts all grams, so it comes first.
    most = counts.orderBy(F.desc("n"), "gram").limit(1 + MOST_HEAVY).toArrow()
    gram, n = (most.column(c).to_numpy() for c in ("gram", "n"))
    return gram[(gram >= 0) & (n > 20) & (n >= 0.75 * share * n.max(initial=0))].astype(np.uint64)


def repeated_windows(documents: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, count): ``count`` consecutive windows from word ``start`` on that start earlier elsewhere."""
    texts = documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = 1 + size // BUCKET_BYTES
    heavy = heavy_grams(texts, rows, buckets, window)

    def pack(batches):
        for part in portions(batches, "text", BATCH_BYTES):
            yield pack_runs(part.column("doc_id").to_numpy(), texts_of(part, "text"), window, heavy, buckets)

    return texts.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(lambda t: repeated_spans(t, window), SPANS)


def remove_repeated_passages(documents: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the words of repeated windows, which are judged on the input.

    Words are separated by ASCII white space. The text becomes the kept words
    joined by one space. ``n_words`` and ``n_removed`` are added and replace
    columns of these names.

    A null text has no words and becomes an empty text. Documents shorter than
    a window stay whole. Rows that repeat an id are taken for the same
    document, so they don't make each other repeats. Rows without an id can't
    be ordered: they keep all words, and nothing repeats them.
    """
    spans = repeated_windows(documents, window, id_col, text_col).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "count"))).alias("__spans")
    )
    base = documents.drop("n_words", "n_removed")
    names = base.columns
    joined = base.join(spans.withColumnRenamed("doc_id", "__id"), F.col(id_col) == F.col("__id"), "left").drop("__id")

    def cut(text: bytes, spans: list | None) -> tuple[str, int, int]:
        words = text.split()
        kept, done = [], 0
        for span in spans or ():
            kept += words[done : max(done, span["start"])]
            done = max(done, span["start"] + span["count"] + window - 1)
        kept += words[done:]
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)

    def apply(batches):
        for part in portions(batches, text_col, BATCH_BYTES):
            made = [cut(*x) for x in zip(texts_of(part, text_col), part.column("__spans").to_pylist())]
            columns = {c: part.column(c) for c in names}
            columns[text_col] = pa.array([x[0] for x in made], pa.string())
            columns["n_words"], columns["n_removed"] = (pa.array([x[i] for x in made], pa.int64()) for i in (1, 2))
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*base.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(apply, schema)
