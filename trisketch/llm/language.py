"""Language identification by a small convolutional network over bytes.

A text is read as UTF-8 bytes in windows of fixed length.  Bytes are embedded,
filters of several widths slide over the window, each filter's strongest
response is kept, and a softmax over these gives the language.  A document's
score for a language is the mean over all its windows, to its very end.

The network is trained in numpy on a bounded sample of labelled documents, the
same number for each language.  It has a few thousand parameters and travels
with the prediction function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
# Labelled documents per language, and windows taken from each: the bound of
# the training sample.
SAMPLE_DOCS = 400
SAMPLE_WINDOWS = 6
# Windows scored at once: bounds the memory of a long text.
SCORE_BLOCK = 256
UNDETERMINED = "und"


def windows(text: bytes) -> np.ndarray:
    """All windows of a text as rows of bytes; A-Z in lower case, the last one filled with blanks."""
    raw = text.lower()
    return np.frombuffer(raw + b" " * (-len(raw) % WINDOW), dtype=np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNet:
    """The trained network: ``params`` are embedding, filters and biases by width, and output layer."""

    languages: list[str]
    params: list[np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNet:
        shapes = [(256, EMBEDDING)]
        for w in WIDTHS:
            shapes += [(w * EMBEDDING, FILTERS), (FILTERS,)]
        shapes += [(len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
        scale = [0.5 if i == 0 else (2 / s[0]) ** 0.5 if len(s) == 2 else 0 for i, s in enumerate(shapes)]
        return cls(languages, [(rng.normal(size=s) * k).astype(np.float32) for s, k in zip(shapes, scale)])

    def _forward(self, x: np.ndarray):
        """Softmax by window, and what the gradient needs."""
        embed, *conv, out, bias = self.params
        e = embed[x]
        pooled, kept = [], []
        for i, w in enumerate(WIDTHS):
            n = WINDOW - w + 1
            cols = np.concatenate([e[:, k:k + n] for k in range(w)], axis=2)
            h = cols.reshape(-1, w * EMBEDDING) @ conv[2 * i]
            h = h.reshape(len(x), n, FILTERS)
            at = h.argmax(axis=1)
            top = np.take_along_axis(h, at[:, None], axis=1)[:, 0] + conv[2 * i + 1]
            pooled.append(np.maximum(top, 0))
            kept.append((cols, at, top > 0))
        hidden = np.concatenate(pooled, axis=1)
        z = hidden @ out + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True), hidden, kept

    def scorer(self):
        """A function giving the softmax by window, several times as fast as the training pass.

        A filter's answer is a sum over the bytes that it covers, so its part
        for each byte, or pair of neighbouring bytes, is looked up in a table.
        """
        embed, *conv, out, bias = self.params
        tables = []
        for i, w in enumerate(WIDTHS):
            one = [embed @ conv[2 * i][k * EMBEDDING:(k + 1) * EMBEDDING] for k in range(w)]
            two = [(k, (one[k][:, None] + one[k + 1]).reshape(-1, FILTERS)) for k in range(0, w - 1, 2)]
            tables.append((WINDOW - w + 1, two, [(w - 1, one[-1])] if w % 2 else []))

        def score(x: np.ndarray) -> np.ndarray:
            t = np.ascontiguousarray(x.T).astype(np.int64)
            pairs = t[:-1] * 256 + t[1:]
            pooled = []
            for i, (n, two, one) in enumerate(tables):
                h = sum(table.take(seen[k:k + n], axis=0)
                        for seen, part in ((pairs, two), (t, one)) for k, table in part)
                pooled.append(np.maximum(h.max(axis=0) + conv[2 * i + 1], 0))
            z = np.concatenate(pooled, axis=1) @ out + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            return p / p.sum(axis=1, keepdims=True)

        return score

    def gradient(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of windows ``x`` with language numbers ``y``."""
        embed, *conv, out, _ = self.params
        p, hidden, kept = self._forward(x)
        p[np.arange(len(y)), y] -= 1
        p /= len(y)
        back = p @ out.T
        d_embed, d_conv = np.zeros_like(embed), []
        rows = np.arange(len(x))[:, None]
        for i, w in enumerate(WIDTHS):
            cols, at, active = kept[i]
            g = back[:, i * FILTERS:(i + 1) * FILTERS] * active
            best = cols[rows, at]  # what each filter saw where it answered most
            d_conv += [np.einsum("nfe,nf->ef", best, g), g.sum(axis=0)]
            d_best = (g[:, :, None] * conv[2 * i].T[None]).reshape(len(x), FILTERS, w, EMBEDDING)
            seen = x[rows[:, :, None], at[:, :, None] + np.arange(w)]
            np.add.at(d_embed, seen, d_best)
        return [d_embed, *d_conv, hidden.T @ p, p.sum(axis=0)]


def train(texts: list[bytes], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.004,
          seed: int = 0) -> ByteNet:
    """Fit a network to windows of labelled texts with Adam."""
    rng = np.random.default_rng(seed)
    net = ByteNet.fresh(sorted(set(labels)), rng)
    xs, ys = [], []
    for text, label in zip(texts, labels):
        w = windows(text)
        xs.append(w[rng.permutation(len(w))[:SAMPLE_WINDOWS]])
        ys += [net.languages.index(label)] * len(xs[-1])
    if not ys:
        return net
    x, y = np.concatenate(xs), np.array(ys)
    mean, square = ([np.zeros_like(p) for p in net.params] for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            step += 1
            pick = order[at:at + batch]
            lr = rate * (1 - epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for p, m, s, g in zip(net.params, mean, square, net.gradient(x[pick], y[pick])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= lr * m / (np.sqrt(s) + 1e-8)
    return net


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNet:
    """Fit a network to a sample of at most about ``SAMPLE_DOCS`` documents per language.

    Rows without text or language teach nothing.  The sample is drawn by a hash
    of the identifier, so reruns agree.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = rows.groupBy(lang_col).count().collect()  # one row per language
    if not counts:
        return ByteNet([], [])
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[0], min(1.0, SAMPLE_DOCS / r["count"]))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 20)) / float(1 << 20)
    sample = (rows.where(draw < share[F.col(lang_col)])
              .select(id_col, lang_col, F.encode(text_col, "utf-8").alias("raw")).collect())
    sample.sort(key=lambda r: (str(r[0]), r[1], bytes(r["raw"])))
    return train([bytes(r["raw"]) for r in sample], [r[1] for r in sample])


def predictor(net: ByteNet):
    """A function from a UTF-8 text, or None, to its language and score.

    A text without a letter gets ``und`` and 0.
    """
    score = net.scorer() if net.languages else None

    def predict(text: bytes | None) -> tuple[str, float]:
        if not score or not text or not any(map(str.isalpha, text.decode())):
            return UNDETERMINED, 0.0
        x = windows(text)
        total = sum(score(x[i:i + SCORE_BLOCK]).sum(axis=0, dtype=float) for i in range(0, len(x), SCORE_BLOCK))
        best = int(np.argmax(total))
        return net.languages[best], min(1.0, float(total[best]) / len(x))

    return predict


def language(net: ByteNet, text: Column) -> Column:
    """Struct column ``(lang_pred, score)`` of a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = predictor(net)
        for raw in batches:
            yield pd.DataFrame([predict(t) for t in raw], columns=["lang_pred", "score"])

    return run(text.cast("binary"))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for a null one."""
    @F.pandas_udf("boolean")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: any(map(str.isalpha, t or "")))

    return run(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones.

    Documents whose identifier's CRC-32 is divisible by 5 are held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = train_on(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(net, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
