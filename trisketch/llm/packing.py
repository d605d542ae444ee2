"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are tokenised whole and only those longer than a sequence are cut.
The pieces are dealt by hash to groups of bounded size.  Within a group each
piece, longest first, goes to the fullest sequence that still takes it.  A local
search then empties sequences: between two that have room it moves a piece, or
exchanges one for one or two for one, whenever that makes the fuller one fuller
and so raises the sum of squared fills.

The sequences of each group with most room are opened again, and the next level packs
the pieces of many groups' leftovers together, until one group is left.  Each level
leaves at most three quarters of its pieces, and deals them to groups of the same
bounded size.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

GROUP_PIECES = 5_000
FAN_IN = 64
# Groups are small but costly, so each gets a task of its own up to this number.
MOST_TASKS = 4_096
# A tokenised word is remembered until so many are; then the memory starts anew.
KNOWN_WORDS = 700_000
# Stands for the end of a word; words that hold this byte themselves are not plain.
WORD_END = b"\x00"


def _token_bytes(token: str, letters: dict[str, int]) -> bytes:
    """A token's bytes, with ``WORD_END`` after those of a token that ends a word."""
    end = token.endswith("</w>")
    return bytes(letters[c] for c in (token[:-4] if end else token)) + (WORD_END if end else b"")


def _merge_ranks(model: dict) -> tuple[dict[bytes, int], np.ndarray]:
    """The rank of each mergeable byte string, in order of merging, and the token id of each rank.

    A word's last byte first merges with the word's end.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(others)}
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    order = [c + "</w>" for c in letters] + merges + list(letters)
    ranks = {_token_bytes(t, letters): rank for rank, t in enumerate(order)}
    return ranks, np.array([model["vocab"][t] for t in order], dtype="<u4")


def _plain(word: str) -> bool:
    """Whether a word is made of lower-case letters that need no further normalisation."""
    return word.isalpha() and word.islower() and (
        word.isascii() or (max(word) < "\u0600" and unicodedata.is_normalized("NFC", word)))


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins text across white space.

    Words repeat a lot, so each distinct one is tokenised once and its ids, as
    packed little-endian 32-bit integers, are looked up from then on.  Plain words
    go through a faster implementation of the same merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        self._tok = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as fh:
            ranks, self._ids = _merge_ranks(json.load(fh)["model"])
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(len(ranks), dtype=bool)
        self._ends[[rank for token, rank in ranks.items() if token.endswith(WORD_END)]] = True
        self._marks = {m: self._encode([m.decode()])[0] for m in (b".", b",")}
        self._known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tok.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Ids of plain words; each word has exactly one token that ends it."""
        if not words:
            return []
        found = self._fast.encode_to_numpy((WORD_END.join(words) + WORD_END).decode())
        raw = self._ids[found].tobytes()
        at = [0, *(4 * np.flatnonzero(self._ends[found]) + 4).tolist()]
        return [raw[a:b] for a, b in zip(at, at[1:])]

    def _learn(self, new: set[bytes]) -> None:
        known, marks = self._known, self._marks
        words = list(new)
        plain, marked, others = [], [], []
        for word, text in zip(words, b"\n".join(words).decode().split("\n")):
            if _plain(text):
                plain.append(word)
            elif word[-1:] in marks and _plain(text[:-1]):
                marked.append(word)
            else:
                others.append(text)
        plain += {w[:-1] for w in marked}.difference(known, plain)
        known.update(zip(plain, self._encode_plain(plain)))
        known.update({w: known[w[:-1]] + marks[w[-1:]] for w in marked})
        known.update(zip([t.encode() for t in others], self._encode(others)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each UTF-8 text."""
        # The names of special tokens are written <|name|> and are case-sensitive.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = set().union(*split).difference(self._known)
        if new:
            self._learn(new)
        get = self._known.__getitem__
        return [b"".join(map(get, w)) for w in split]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python process, so that later tasks profit from the words it knows."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, keys: list[str], tokenizer_path: str, length: int = 4096,
                 end_id: int = 1, text_col: str = "text") -> DataFrame:
    """``(keys..., piece, start, length, ids)``: the pieces of each tokenised row.

    A document is its ids and then ``end_id``, so a null or empty text gives one
    piece with that id alone.  ``ids`` holds little-endian 32-bit integers.
    """
    rows = docs.select(*keys, F.col(text_col).cast("binary").alias("_text"))

    def run(batches):
        encode = _tokenizer(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for big in batches:
            for at in range(0, big.num_rows, 500):
                b = big.slice(at, 500)
                row, piece, size, ids = [], [], [], []
                for i, raw in enumerate(encode([t or b"" for t in b.column("_text").to_pylist()])):
                    raw += end
                    for k, lo in enumerate(range(0, len(raw), 4 * length)):
                        row.append(i)
                        piece.append(k)
                        ids.append(raw[lo:lo + 4 * length])
                        size.append(len(ids[-1]) // 4)
                piece = np.array(piece)
                yield pa.RecordBatch.from_arrays(
                    [b.column(k).take(pa.array(row)) for k in keys]
                    + [pa.array(piece, pa.int32()), pa.array(piece * length, pa.int64()),
                       pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    names=[*keys, "piece", "start", "length", "ids"])

    schema = rows.select(*keys).schema.add("piece", "integer").add("start", "long").add("length", "long")
    return rows.mapInArrow(run, schema.add("ids", "binary"))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes`` by bin: longest first, each into the fullest bin that takes it."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = rooms >> sizes[i]
        if fits:
            room = sizes[i] + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(i)
        room -= sizes[i]
        if room:
            by_room.setdefault(room, []).append(at)
            rooms |= 1 << room
    return bins


def _subsets(pieces: list[int], sizes: list[int], most: int) -> dict[int, tuple[int, ...]]:
    """One choice of up to ``most`` pieces for each total size that such choices have."""
    alike: dict[int, list[int]] = {}
    for i in pieces:
        alike.setdefault(sizes[i], []).append(i)
    out = {0: ()} | {size: (same[0],) for size, same in alike.items()}
    if most > 1:
        # More than two pieces of one size offer nothing new.
        few = [i for same in alike.values() for i in same[:2]]
        out = {sizes[i] + sizes[j]: (i, j) for i, j in combinations(few, 2)} | out
    return out


class _Offers:
    """What open bins can give away in an exchange: no piece, one or two, by total size.

    ``total``, ``pieces`` and ``owner`` have an entry for each offer; the offers of a
    bin that has changed get the owner -1 and are cleared away from time to time.
    """

    def __init__(self, bins: list[list[int]], sizes: list[int], open_bins: list[int]):
        self._bins, self._sizes = bins, sizes
        self.total = self.pieces = self.owner = np.empty(0, dtype=np.int64)
        self._add(open_bins)

    def _add(self, changed: list[int]) -> None:
        found = [(total, len(choice), k) for k in changed
                 for total, choice in _subsets(self._bins[k], self._sizes, 2).items()]
        new = np.array(found, dtype=np.int64).reshape(-1, 3).T
        self.total, self.pieces, self.owner = (
            np.concatenate(x) for x in zip((self.total, self.pieces, self.owner), new))

    def renew(self, *changed: int) -> None:
        self.owner[np.isin(self.owner, changed)] = -1
        self._add([k for k in changed if self._bins[k]])
        live = self.owner >= 0
        if 2 * live.sum() < len(live):
            self.total, self.pieces, self.owner = self.total[live], self.pieces[live], self.owner[live]


def _best_exchange(giver: int, bins: list[list[int]], sizes: list[int], fill: np.ndarray, offers: _Offers,
                   capacity: int) -> tuple[int, tuple[int, ...], tuple[int, ...]] | None:
    """The bin, what it takes and what it gives, that raise the sum of squared fills most; None if nothing does.

    The giver moves a piece, or exchanges one for one, two for one or one for two, with
    a bin at least as full.  All offers are looked at in one pass.
    """
    full = fill[offers.owner]
    able = (full >= fill[giver]) & (full < capacity) & (offers.owner != giver)
    best, choice = 0, None
    for most, most_back in ((1, 2), (2, 1)):
        gives = _subsets(bins[giver], sizes, most)
        totals = np.array(sorted(gives))
        rows = np.flatnonzero(able & (offers.pieces <= most_back))
        back, there = offers.total[rows], full[rows]
        # The largest total that fits once the other bin has given its offer.
        take = totals[np.searchsorted(totals, back + capacity - there, "right") - 1]
        gain = take - back
        worth = np.where(gain > 0, gain * (there - fill[giver] + gain), 0)
        if len(rows) and worth.max() > best:
            k = int(worth.argmax())
            taker = int(offers.owner[rows[k]])
            best = worth[k]
            choice = taker, gives[int(take[k])], _subsets(bins[taker], sizes, most_back)[int(back[k])]
    return choice


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Local search between bins with room, until no exchange helps or the fewest possible bins are left.

    Each bin, emptiest first, gives to fuller ones as long as that raises the sum of
    squared fills.
    """
    fewest = -(-sum(sizes) // capacity)
    # The last entry belongs to offers without an owner.
    fill = np.array([sum(sizes[i] for i in b) for b in bins] + [capacity])
    going = [k for k in range(len(bins)) if fill[k] < capacity]
    left, changed = len(bins), True
    offers = _Offers(bins, sizes, going if left > fewest else [])
    while changed and left > fewest:
        changed = False
        for giver in sorted(going, key=lambda k: fill[k]):
            while bins[giver] and left > fewest:
                found = _best_exchange(giver, bins, sizes, fill, offers, capacity)
                if not found:
                    break
                taker, take, back = found
                bins[taker] = [i for i in bins[taker] if i not in back] + list(take)
                bins[giver] = [i for i in bins[giver] if i not in take] + list(back)
                for k in (giver, taker):
                    fill[k] = sum(sizes[i] for i in bins[k])
                offers.renew(giver, taker)
                left -= not bins[giver]
                changed = True
        going = [k for k in going if bins[k] and fill[k] < capacity]
    return [b for b in bins if b]


def _pack_group(order: list[str], capacity: int, level: int, last: bool):
    """A function that packs one group, given as an Arrow table.

    Unless it is the ``last`` one, up to three quarters of the pieces stay
    unplaced: those in the sequences with most room for each of their pieces.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in order])
        sizes = rows["length"].to_pylist()
        sequence = np.full(len(sizes), -1, dtype=np.int64)
        offset = np.zeros(len(sizes), dtype=np.int64)
        first = (level << 54) + (rows["grp"][0].as_py() << 20)
        bins = sorted(improve(best_fit(sizes, capacity), sizes, capacity),
                      key=lambda b: (sum(sizes[i] for i in b) - capacity) / len(b))
        left = 0 if last else len(sizes) * 3 // 4
        for k, b in enumerate(bins):
            ends = np.cumsum([sizes[i] for i in b])
            if len(b) <= left and ends[-1] < capacity:
                left -= len(b)
            else:
                sequence[b] = first + k
                offset[b[1:]] = ends[:-1]
        new = {"sequence_id": sequence, "offset": offset}
        return pa.table({c: new.get(c, rows[c]) for c in rows.column_names})

    return run


def pack(pieces: DataFrame, order: list[str], capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Places in a sequence follow each other without gaps from 0.  ``order`` names
    columns that decide between rows; rows that agree in them are
    interchangeable.  All other columns are carried along.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    rows = pieces.select("*", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("long").alias("grp"),
                         F.lit(-1).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, level = None, 0
    while True:
        last = groups == 1
        run = _pack_group(order, capacity, level, last)
        spread = rows.repartition(min(groups, MOST_TASKS), "grp")
        packed = materialize(spread.groupBy("grp").applyInArrow(run, rows.schema))
        closed = packed.where("sequence_id >= 0")
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done.drop("grp")
        rows, level = packed.where("sequence_id < 0"), level + 1
        groups = max(1, -(-groups // FAN_IN), -(-rows.count() // GROUP_PIECES))
        rows = rows.withColumn("grp", F.pmod(F.xxhash64(*order, F.lit(level)), F.lit(groups)).cast("long"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)`` of each piece of each row.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    Rows that repeat an identifier or a text are packed like any others, and an
    empty table gives an empty result.  Other columns of ``docs`` are not read.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, [id_col], path, length, text_col=text_col)
    slim = materialize(pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(slim, [id_col, "piece", "ids_crc32"], length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each tokenised document piece in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
