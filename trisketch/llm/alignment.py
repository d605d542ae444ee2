"""Alignment of two tokenizers over a corpus, through inverted bitmaps of token pairs.

Both tokenizers cut the same bytes, so a token of one and a token of the other are
linked where they end at the same byte.  An inverted index counts the links: for
each token pair it holds a bitmap of the documents that have the pair, and one
more bitmap for each binary digit of the repeats within a document.  The number of
documents is then a count of set bits, and the number of links a weighted one.

Documents are numbered within ranges of bounded size.  A bitmap covers one range and
is stored as its non-zero bytes and their places, so a rare pair takes a few bytes
and a pair that every document has takes one short row for each range.  Bitmaps of
different ranges share no document; their counts add up.  To score documents, each
bitmap takes the counts of its pair back to the documents of its range.

Neither tokenizer joins text across a space that stands between two other
characters.  So texts are cut there, each distinct segment is aligned once, and
repeats are looked up.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# How the byte-level tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANGE_DOCUMENTS = 4096
# A range also ends when its documents hold so many links.
RANGE_LINKS = 4_000_000
# Characters of text that are aligned at once, and of segments that are remembered.
PART_CHARS = 2_000_000
KNOWN_CHARS = 4_000_000

_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s | \s|\A | \Z")


class Aligner:
    """Token groups and links of texts under a byte-level and a piece tokenizer."""

    def __init__(self, byte_ranks: str, piece_model: str):
        import sentencepiece
        import tiktoken
        with open(byte_ranks, "rb") as fh:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, fh)}
        self._a = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens_a[rank] = token
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the piece tokenizer joins text across spaces")
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self._size_a = np.array([len(t) for t in tokens_a])
        self._size_b = np.array([len(t) for t in self._bytes_b])
        self.n_b = len(pieces)
        # Each number as text, before another of its group, before ``|`` and before ``;``.
        numbers = [str(i) for i in range(max(len(tokens_a), len(pieces)))]
        self._written = [n + mark for mark in ",|;" for n in numbers]
        self._width = np.array([len(w) for w in self._written])
        self._known: dict[str, tuple[str, bytes, int, int] | None] = {}
        self._known_chars = 0

    def _learn(self, segments: list[str]) -> None:
        """Align distinct segments as one text in which single spaces part them."""
        text = " ".join(segments)
        raw = b" " + text.encode()
        a = np.array(self._a.encode_ordinary(" " + text))
        found_b = self._b.encode(text)
        if b"".join(map(self._bytes_b.__getitem__, found_b)) != raw:
            # The piece tokenizer rewrites some characters: find the segments that hold them.
            if len(segments) == 1:
                self._known[segments[0]] = None
            else:
                half = len(segments) // 2
                self._learn(segments[:half])
                self._learn(segments[half:])
            return
        b = np.array(found_b)
        end_a, end_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        links = (a[last_a] * self.n_b + b[last_b]).astype("<u4").tobytes()
        # All tokens in the order in which groups are written: those of a group's A side, then of its B side.
        side = len(self._written) // 3
        group_a = np.searchsorted(last_a, np.arange(len(a)))
        group_b = np.searchsorted(last_b, np.arange(len(b)))
        a[last_a] += side
        b[last_b] += 2 * side
        tokens = np.concatenate([a, b])[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
        written = "".join(map(self._written.__getitem__, tokens.tolist()))
        places = np.concatenate([[0], np.cumsum(self._width[tokens])])
        ends = np.cumsum([len(s.encode()) + 1 for s in segments])
        n_a, n_b = np.searchsorted(end_a, ends, "right"), np.searchsorted(end_b, ends, "right")
        n_links = np.searchsorted(end_a[last_a], ends, "right")
        char = places[n_a + n_b]
        rows = np.stack([n_a, n_b, n_links, char], axis=1).tolist()
        a0 = b0 = k0 = c0 = 0
        for segment, (a1, b1, k1, c1) in zip(segments, rows):
            self._known[segment] = (written[c0:c1], links[4 * k0:4 * k1], a1 - a0, b1 - b0)
            a0, b0, k0, c0 = a1, b1, k1, c1

    def align(self, texts: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        """Groups as text, packed links, and numbers of A and B tokens of each text.

        The result is None for a text that the piece tokenizer can't give back.
        """
        split = [_BETWEEN.split(t) if _OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        if self._known_chars > KNOWN_CHARS:
            self._known.clear()
            self._known_chars = 0
        new = set().union(*split).difference(self._known)
        self._known_chars += sum(map(len, new))
        # White space at a text's ends would join with the space that parts segments.
        edges = [s for s in new if s[0].isspace() or s[-1].isspace()]
        for segments in [list(new.difference(edges)), *([s] for s in edges)]:
            if segments:
                self._learn(segments)
        out = []
        for segments in split:
            found = list(map(self._known.__getitem__, segments))
            if None in found:
                out.append(None)
            else:
                groups, links, n_a, n_b = zip(*found)
                out.append(("".join(groups), b"".join(links), sum(n_a), sum(n_b)))
        return out


@lru_cache(maxsize=1)
def _aligner(byte_ranks: str, piece_model: str) -> Aligner:
    """One aligner for each Python process, so that later tasks profit from the segments it knows."""
    return Aligner(byte_ranks, piece_model)


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text cut at spaces between other characters, in parts of ``size`` or a little more."""
    at = 0
    while len(text) - at > size:
        cut = _BETWEEN.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def _decoded(raw: bytes | None) -> str:
    try:
        return (raw or b"").decode()
    except UnicodeDecodeError:
        return ""


def _align_rows(aligner: Aligner, raws: list[bytes | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
    """``(n_a, n_b, n_groups, groups_sha256, links)`` of each text, aligned in parts of bounded size."""
    queue: list[tuple[int, str]] = []
    digests = [sha256() for _ in raws]
    counts = np.zeros((len(raws), 2), dtype=np.int64)
    links: list[list[bytes]] = [[] for _ in raws]
    broken, waiting = set(), 0

    def flush():
        for (i, _), found in zip(queue, aligner.align([t for _, t in queue])):
            if found is None:
                broken.add(i)
                continue
            groups, packed, n_a, n_b = found
            # The last mark of a text isn't written: each part but the first puts it before its own groups.
            digests[i].update(((";" if links[i] else "") + groups[:-1]).encode())
            links[i].append(packed)
            counts[i] += n_a, n_b
        queue.clear()

    for i, raw in enumerate(raws):
        text = _decoded(raw)
        for part in text_parts(text) if text else ():
            queue.append((i, part))
            waiting += len(part)
            if waiting > PART_CHARS:
                flush()
                waiting = 0
    flush()
    for i in range(len(raws)):
        if i in broken or not links[i]:
            yield 0, 0, 0, "", np.empty(0, dtype="<u4")
        else:
            found = np.frombuffer(b"".join(links[i]), dtype="<u4")
            yield int(counts[i, 0]), int(counts[i, 1]), len(found), digests[i].hexdigest(), found


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that follow each other in ``data`` and end at the byte offsets ``ends``."""
    offsets = np.concatenate([[0], ends]).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _bitmaps(keys: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Pairs, and the places and values of their bitmaps' non-zero bytes, from sorted ``pair << 16 | slot``."""
    octets, start = np.unique(keys >> 3, return_index=True)
    bits = np.bitwise_or.reduceat(np.left_shift(1, keys & 7).astype(np.uint8), start)
    pairs, first = np.unique(octets >> 13, return_index=True)
    ends = np.append(first[1:], len(octets))
    return pairs, _binaries((octets & 0x1FFF).astype("<u2"), 2 * ends), _binaries(bits, ends)


def pair_bitmaps(pairs: np.ndarray, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray, pa.Array, pa.Array]]:
    """``(plane, pairs, places, bits)`` of one range's links, given as pairs and documents' slots.

    Plane 0 has the bitmaps of documents.  In plane ``k`` a bit is set where binary
    digit ``k - 1`` of the pair's repeats, those beyond the first link, is 1.
    """
    keys, counts = np.unique(pairs.astype(np.int64) << 16 | slots, return_counts=True)
    if len(keys):
        yield 0, *_bitmaps(keys)
    repeats, plane = counts - 1, 1
    while repeats.any():
        if (repeats & 1).any():
            yield plane, *_bitmaps(keys[repeats & 1 == 1])
        repeats, plane = repeats >> 1, plane + 1


INDEX_COLUMNS = {"range": pa.int64(), "slot": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
                 "groups_sha256": pa.string(), "pair": pa.int64(), "plane": pa.int32(), "places": pa.binary(),
                 "bits": pa.binary()}


def alignment_index(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned documents and the inverted bitmaps of their token pairs, in one written table.

    A row with a ``slot`` is a document.  Any other one is a bitmap of ``pair``, which
    is the A token's id times the size of B's vocabulary, plus the B token's id.
    """
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("_text"))

    def run(batches):
        aligner = _aligner(ranks, model)
        number, slot, pairs, slots = TaskContext.get().partitionId() << 32, 0, [], []

        def table(id_type, n, **columns):
            return pa.RecordBatch.from_arrays(
                [columns.get("id", pa.nulls(n, id_type))]
                + [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in INDEX_COLUMNS.items()],
                names=["id", *INDEX_COLUMNS])

        def bitmaps(id_type):
            for plane, found, places, bits in pair_bitmaps(np.concatenate(pairs), np.concatenate(slots)):
                n = len(found)
                yield table(id_type, n, range=np.full(n, number), pair=found, plane=np.full(n, plane),
                            places=places, bits=bits)

        id_type = None
        for big in batches:
            id_type = big.column("id").type
            for at in range(0, big.num_rows, 512):
                b = big.slice(at, 512)
                n_a, n_b, n_groups, digest, links = zip(*_align_rows(aligner, b.column("_text").to_pylist()))
                here = np.arange(slot, slot + b.num_rows)
                yield table(id_type, b.num_rows, id=b.column("id"), range=np.full(b.num_rows, number), slot=here,
                            n_a=n_a, n_b=n_b, n_groups=n_groups, groups_sha256=digest)
                pairs += links
                slots.append(np.repeat(here, n_groups))
                slot += b.num_rows
                if slot > RANGE_DOCUMENTS - 512 or sum(map(len, slots)) > RANGE_LINKS:
                    yield from bitmaps(id_type)
                    number, slot, pairs, slots = number + 1, 0, [], []
        if pairs:
            yield from bitmaps(id_type)

    types = {"int64": "bigint", "int32": "int", "string": "string", "binary": "binary"}
    columns = ", ".join(f"`{c}` {types[str(t)]}" for c, t in INDEX_COLUMNS.items())
    return materialize(rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {columns}"))


def pair_counts(index: DataFrame) -> DataFrame:
    """``(pair, n_documents, n_links)`` of each token pair, from set bits of its bitmaps."""
    worth = F.when(F.col("plane") == 0, F.lit(1)).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    set_bits = F.bitmap_count("bits")
    return index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, set_bits).otherwise(0)).alias("n_documents"),
        F.sum(set_bits * worth).alias("n_links"))


def _score(documents: pa.Table, bitmaps: pa.Table) -> pa.Table:
    """Documents of one range with the scores that its bitmaps bring back to them."""
    n = RANGE_DOCUMENTS
    best, total = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    if bitmaps.num_rows:
        places = np.frombuffer(b"".join(bitmaps["places"].to_pylist()), dtype="<u2")
        bits = np.frombuffer(b"".join(bitmaps["bits"].to_pylist()), dtype=np.uint8)
        row = np.repeat(np.arange(bitmaps.num_rows), pc.binary_length(bitmaps["bits"]).to_numpy())
        octet, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
        slot, row = places[octet].astype(np.int64) * 8 + bit, row[octet]
        plane = bitmaps["plane"].to_numpy()
        worth = np.left_shift(1, np.maximum(plane.astype(np.int64) - 1, 0))
        np.add.at(total, slot, (worth * bitmaps["n_links"].to_numpy())[row])
        np.add.at(best, slot, (worth * bitmaps["best"].to_numpy())[row])
    slot = documents["slot"].to_numpy()
    new = {"n_links": documents["n_groups"], "n_best": pa.array(best[slot]), "count_sum": pa.array(total[slot])}
    return pa.table({c: new[c] if c in new else documents[c] for c in SCORED})


SCORED = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: how the two tokenizers align on its text.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the shortest stretches that both
    tokenizers end at the same byte, and ``n_links`` the linked tokens, one pair for
    each group.  ``n_best`` counts the links whose pair is the most frequent one of its
    B token in all of ``docs``, ties included; ``count_sum`` adds up the frequencies.
    ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer can't give back byte for byte, has
    no tokens: all counts are 0 and the digest is empty.  Rows that repeat an
    identifier or a text count each time.  An empty table gives an empty result, and
    other columns are not read.  ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    index = alignment_index(docs, tokenizer_dir, id_col, text_col)
    n_b = _vocabulary_size(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    counts = materialize(pair_counts(index).select("pair", (F.col("pair") % n_b).alias("b"), "n_links"))
    top = counts.groupBy("b").agg(F.max("n_links").alias("most"))
    scores = counts.join(F.broadcast(top), "b").select(  # at most one row for each B token
        "pair", "n_links", (F.col("n_links") == F.col("most")).cast("long").alias("best"))
    bitmaps = (index.where("pair is not null").select("range", "pair", "plane", "places", "bits")
               .join(scores, "pair").drop("pair"))
    documents = index.where("slot is not null").select(
        F.col("range").alias("home"), "slot", "id", "n_a", "n_b", "n_groups", "groups_sha256")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in SCORED[1:-1]) + ", groups_sha256 string"
    return (documents.groupBy("home").cogroup(bitmaps.groupBy("range")).applyInArrow(_score, schema)
            .withColumnRenamed("id", id_col))


def _vocabulary_size(piece_model: str) -> int:
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=piece_model).vocab_size()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align on each document."""
    return align_documents(read_table(spark, data_dir, "documents"))
