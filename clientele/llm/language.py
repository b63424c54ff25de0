"""Language of a text, from a bidirectional gated recurrent network over its bytes.

The network reads windows of bytes in both directions, labels every position with a
language and averages the labels over all letters of the document.  It is trained in numpy
by backpropagation through time on a bounded sample of labelled documents; prediction
covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, widened

UNKNOWN = "und"
#: Labelled documents per language, and characters of each, that training draws at most.
DOCUMENTS_PER_LANGUAGE = 600
CHARS_PER_DOCUMENT = 400
HIDDEN = 8
TRAINED_WINDOW, WINDOW = 32, 64
#: Windows that are read side by side.
ROWS = 2048
EPOCHS, BATCH, RATE = 8, 512, 0.02
#: Byte values that belong to letters; the rest do not count in a document's average.
IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


class Network:
    """Weights of both directions and of the labels.

    In each direction ``h += z * (c - h)`` with gate ``z = sigmoid(..)`` and candidate
    ``c = tanh(..)``, both from the byte and the last ``h``.  The gate's weights are kept
    halved, so that one ``tanh`` serves for both.
    """

    def __init__(self, labels: list[str], rng: np.random.Generator):
        self.labels, n = labels, len(labels)
        self.weights = {}
        for d in "fb":
            self.weights[f"{d}_in"] = rng.normal(0, 0.3, (256, 2 * HIDDEN)).astype(np.float32)
            self.weights[f"{d}_in"][:, :HIDDEN] -= 0.5  # gates start half closed
            self.weights[f"{d}_back"] = rng.normal(0, 0.3, (HIDDEN, 2 * HIDDEN)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * HIDDEN, n)).astype(np.float32)
        self.weights["bias"] = np.zeros(n, np.float32)

    def read(self, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each position of ``codes`` (positions x windows), read forward or backward."""
        steps, rows = codes.shape
        table, back = self.weights[f"{way}_in"], self.weights[f"{way}_back"]
        states, h = np.empty((steps, rows, HIDDEN), np.float32), np.zeros((rows, HIDDEN), np.float32)
        a, inputs = np.empty((rows, 2 * HIDDEN), np.float32), np.empty((rows, 2 * HIDDEN), np.float32)
        for t in range(steps) if way == "f" else reversed(range(steps)):
            np.matmul(h, back, out=a)
            np.take(table, codes[t], axis=0, out=inputs, mode="clip")
            a += inputs
            np.tanh(a, out=a)
            z = a[:, :HIDDEN] * np.float32(0.5) + np.float32(0.5)
            c = a[:, HIDDEN:]
            if keep is not None:
                keep.append((t, h, z, c.copy()))
            h = np.add(h, z * (c - h), out=states[t])
        return states

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language at each position."""
        n = HIDDEN
        logits = self.read(codes, "f").reshape(-1, n) @ self.weights["out"][:n] + self.read(codes, "b").reshape(-1, n) @ self.weights["out"][n:] + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits.reshape(*codes.shape, -1)

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all positions that hold letters."""
        kept, states = {"f": [], "b": []}, []
        for way in "fb":
            states.append(self.read(codes, way, kept[way]))
        both = np.concatenate(states, axis=2)
        logits = both @ self.weights["out"] + self.weights["bias"]
        error = np.exp(logits - logits.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[:, np.arange(len(truth)), truth] -= 1
        error *= (IS_LETTER[codes] / max(1, IS_LETTER[codes].sum()))[:, :, None]
        flat = error.reshape(-1, error.shape[2]).astype(np.float32)
        grown = {"out": both.reshape(-1, 2 * HIDDEN).T @ flat, "bias": flat.sum(axis=0)}
        from_above = (flat @ self.weights["out"].T).reshape(both.shape)
        for k, way in enumerate("fb"):
            table, back = np.zeros((256, 2 * HIDDEN), np.float32), np.zeros((HIDDEN, 2 * HIDDEN), np.float32)
            dh = np.zeros_like(from_above[0, :, :HIDDEN])
            for t, h, z, c in reversed(kept[way]):
                dh = dh + from_above[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                da = np.concatenate([dh * (c - h) * 2 * z * (1 - z), dh * z * (1 - c * c)], axis=1)
                back += h.T @ da
                hot = np.zeros((len(truth), 256), np.float32)
                hot[np.arange(len(truth)), codes[t]] = 1
                table += hot.T @ da
                dh = dh * (1 - z) + da @ self.weights[f"{way}_back"].T
            grown |= {f"{way}_in": table, f"{way}_back": back}
        return grown

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over the letters of each text; zeros for a text without any."""
        joined = np.frombuffer(b"".join(t + bytes(-len(t) % WINDOW) for t in texts), np.uint8).reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // WINDOW) for t in texts])
        total, letters = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        for i in range(0, len(joined), ROWS):
            codes = np.ascontiguousarray(joined[i : i + ROWS].T)
            counted = IS_LETTER[codes].astype(np.float32)
            np.add.at(total, owner[i : i + ROWS], np.einsum("trl,tr->rl", self.label(codes), counted))
            np.add.at(letters, owner[i : i + ROWS], counted.sum(axis=0))
        return total / np.maximum(letters, 1)[:, None]


def train(texts: list[str], labels: list[str], seed: int = 5) -> Network:
    """A network fitted to the given excerpts by Adam."""
    rng = np.random.default_rng(seed)
    net = Network(sorted(set(labels)), rng)
    windows, truth = [], []
    for text, label in zip(texts, labels):
        data = text.encode()
        for i in range(0, max(1, len(data) - TRAINED_WINDOW + 1), TRAINED_WINDOW):
            windows.append(data[i : i + TRAINED_WINDOW].ljust(TRAINED_WINDOW, b"\0"))
            truth.append(net.labels.index(label))
    codes, truth = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, TRAINED_WINDOW), np.array(truth)
    first, second = ({k: np.zeros_like(w) for k, w in net.weights.items()} for _ in range(2))
    steps = EPOCHS * -(-len(codes) // BATCH)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(codes), BATCH)
        for k, g in net.gradients(np.ascontiguousarray(codes[rows].T), truth[rows]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net.weights[k] -= RATE * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return net


def fit_languages(docs: DataFrame, text: str, label: str) -> Network | None:
    """A network trained on excerpts of at most so many documents per language as set above.

    Documents without a label or without letters are left out; None if no document is left.
    The sample is drawn by a hash of the text, so the same table gives the same network.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).where("label is not null and text rlike '\\\\p{L}'")
    counts = dict(rows.groupBy("label").count().orderBy(F.desc("count"), "label").collect())
    if not counts:
        return None
    dice = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.3 * DOCUMENTS_PER_LANGUAGE / n))])
    start = (F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - CHARS_PER_DOCUMENT)) + 1).cast("int")
    drawn = rows.where(F.col("label").isin(list(counts))).where(dice < share[F.col("label")]).select("label", F.substring("text", start, F.lit(CHARS_PER_DOCUMENT)).alias("text"))
    sample = sorted(drawn.toLocalIterator(), key=lambda r: (r["label"], r["text"]))
    kept = [r for label in counts for r in [r for r in sample if r["label"] == label][:DOCUMENTS_PER_LANGUAGE]]
    return train([r["text"] for r in kept], [r["label"] for r in kept])


def label_languages(docs: DataFrame, text: str, net: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter gets ``und`` and 0.0, as does every text if there
    is no network.  Columns of those two names are replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "score")
    schema = widened(docs, "lang_pred string, score double")
    at = docs.columns.index(text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch.column(at).to_pylist()]
                found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if net and (with_letters := [i for i, t in enumerate(texts) if t]):
                    means = net.documents([texts[i].encode() for i in with_letters])
                    for i, best, score in zip(with_letters, means.argmax(axis=1), means.max(axis=1)):
                        found[i], scores[i] = net.labels[best], min(1.0, float(score))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(label, schema)


def _held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def run_language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_rows(spark, folder, "documents")
    net = fit_languages(docs.where(~_held_out("doc_id")), "text", "lang")
    return label_languages(docs.select("doc_id", _held_out("doc_id").alias("held_out"), "text"), "text", net).drop("text")
