"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of text, each keeps its strongest
response, and a softmax layer reads the languages from those. The network is
trained here, in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Labelled documents that training looks at, spread evenly over the languages.
TRAINING_ROWS = 6000
STEPS = 400
BATCH = 128
#: Windows whose filter responses are held in memory at once.
AT_ONCE = 512

UNKNOWN = "und"
LETTER = r"\p{L}"
FOUND = "struct<lang:string,score:double>"


@dataclass
class ByteNet:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def tables(self) -> dict[str, np.ndarray]:
        """Responses of the filters to each pair of bytes, or to a single third one."""
        w = self.weights
        tables = {}
        for width in WIDTHS:
            single = [w["bytes"] @ part for part in np.split(w[f"conv{width}"], width)]
            for k in range(0, width - 1, 2):
                tables[f"{width}.{k}"] = (single[k][:, None] + single[k + 1][None]).reshape(-1, FILTERS)
            if width % 2:
                tables[f"{width}.last"] = single[-1]
        return tables


def new_net(languages: list[str], rng: np.random.Generator) -> ByteNet:
    shapes = {"bytes": (256, EMBEDDING), **{f"conv{w}": (w * EMBEDDING, FILTERS) for w in WIDTHS}, "out": (len(WIDTHS) * FILTERS, len(languages))}
    weights = {name: (rng.normal(size=shape) * (0.5 if name == "bytes" else (2 / shape[0]) ** 0.5)).astype(np.float32) for name, shape in shapes.items()}
    weights["bias"] = np.zeros(len(languages), np.float32)
    return ByteNet(languages, weights)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gradients(w: dict[str, np.ndarray], windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy; only each filter's strongest place counts."""
    rows = np.arange(len(windows))[:, None]
    embedded = w["bytes"][windows]
    pooled, places = [], []
    for width in WIDTHS:
        slid = np.concatenate([embedded[:, k : WINDOW - width + 1 + k] for k in range(width)], axis=2)
        response = slid @ w[f"conv{width}"]
        best = response.argmax(axis=1)
        places.append((best, slid[rows, best]))
        pooled.append(response[rows, best, np.arange(FILTERS)])
    features = np.maximum(np.concatenate(pooled, axis=1), 0)
    error = softmax(features @ w["out"] + w["bias"])
    error[rows[:, 0], truth] -= 1
    error /= len(windows)
    grads = {"out": features.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(w["bytes"])}
    back = np.split((error @ w["out"].T) * (features > 0), len(WIDTHS), axis=1)
    for width, (best, seen), flow in zip(WIDTHS, places, back):
        grads[f"conv{width}"] = np.einsum("bf,bfi->if", flow, seen)
        to_bytes = flow[:, :, None] * w[f"conv{width}"].T[None]
        for k in range(width):
            part = to_bytes[:, :, k * EMBEDDING : (k + 1) * EMBEDDING]
            np.add.at(grads["bytes"], windows[rows, best + k], part)
    return grads


def train(samples: list[tuple[str, bytes]], steps: int = STEPS, seed: int = 0) -> ByteNet:
    """A network fitted to (language, text) samples with Adam.

    A third of the windows are cut short, so that short texts are known too.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    net = new_net(languages, rng)
    if len(languages) < 2:
        return net
    windows = np.zeros((len(samples), WINDOW), np.uint8)
    for row, (_, text) in zip(windows, samples):
        row[: len(text[:WINDOW])] = np.frombuffer(text[:WINDOW], np.uint8)
    truth = np.array([languages.index(language) for language, _ in samples])
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in net.weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(len(samples), size=BATCH)
        batch = windows[chosen]
        length = np.where(rng.random(BATCH) < 1 / 3, rng.integers(12, WINDOW, BATCH), WINDOW)
        batch[np.arange(WINDOW)[None] >= length[:, None]] = 0
        rate = 0.01 * (1 - step / (steps + 1))
        for name, grad in gradients(net.weights, batch, truth[chosen]).items():
            mean, square = moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            net.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def responses(tables: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Each filter's strongest response in each window."""
    pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
    pooled = []
    for width in WIDTHS:
        places = WINDOW - width + 1
        total = tables[f"{width}.0"][pairs[:, :places]]
        for k in range(2, width - 1, 2):
            total += tables[f"{width}.{k}"][pairs[:, k : k + places]]
        if width % 2:
            total += tables[f"{width}.last"][windows[:, width - 1 :]]
        pooled.append(total.max(axis=1))
    return np.maximum(np.concatenate(pooled, axis=1), 0)


def predict(net: ByteNet, tables: dict[str, np.ndarray], texts: list[bytes | None]) -> list[dict]:
    """The most probable language of each whole text.

    Its windows vote with their probabilities, weighted by their bytes.
    """
    texts = [text or b"" for text in texts]
    counts = np.array([-(-len(text) // WINDOW) for text in texts], dtype=np.int64)
    windows = np.frombuffer(b"".join(text.ljust(n * WINDOW, b"\0") for text, n in zip(texts, counts)), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    votes = np.zeros((len(texts), len(net.languages)))
    for at in range(0, len(windows), AT_ONCE):
        part = windows[at : at + AT_ONCE]
        likely = softmax(responses(tables, part) @ net.weights["out"] + net.weights["bias"])
        np.add.at(votes, owner[at : at + AT_ONCE], likely * (part > 0).sum(axis=1, keepdims=True))
    total = votes.sum(axis=1)
    best = votes.argmax(axis=1)
    return [{"lang": net.languages[k], "score": float(min(1.0, votes[i, k] / total[i]))} if total[i] else {"lang": UNKNOWN, "score": 0.0} for i, k in enumerate(best)]


@lru_cache(maxsize=1)
def _ready(net: Broadcast) -> tuple[ByteNet, dict[str, np.ndarray]]:
    return net.value, net.value.tables()


def sampled(key: str, rate: Column) -> Column:
    """True for about ``rate``, from 0 to 1, of all keys, however small it is."""
    return F.xxhash64(key).cast("double") / float(1 << 64) + 0.5 < rate


def learn(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> ByteNet:
    """A network trained on one window from each of about ``rows`` labelled documents.

    Rows without text, letters or label are not used. Which documents are taken, and
    from where in the text, follows from their ids, so reruns agree.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(LETTER) & F.col(doc_id).isNotNull())
    sizes = {row[0]: row[1] for row in usable.groupBy(lang).count().collect()}
    if not sizes:
        return ByteNet([], {})
    share = rows / len(sizes)
    rates = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(2.0, share / n))))
    start = F.pmod(F.xxhash64(doc_id, F.lit(1)), F.greatest(F.length(text) - WINDOW, F.lit(1))) + 1
    window = F.substring(F.col(text), start.cast("int"), F.lit(WINDOW))
    sample = usable.where(sampled(doc_id, rates[F.col(lang)])).select(F.col(lang), window.cast("binary"), F.col(doc_id)).limit(2 * rows)
    return train([(row[0], bytes(row[1])) for row in sorted(sample.collect(), key=lambda row: row[2])])


def identify(docs: DataFrame, net: ByteNet, into: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``into`` of ``lang`` and ``score``, from 0 to 1.

    Null texts and texts without letters are ``und`` with score 0, and so is
    everything if the network knows no language.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not net.languages:
        return docs.withColumn(into, unknown)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf(FOUND)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array(predict(*_ready(shared), texts.to_pylist()), pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    found = docs.withColumn(into, read.asNondeterministic()(F.col(text).cast("binary")))
    return found.withColumn(into, F.when(F.col(text).rlike(LETTER), F.col(into)).otherwise(unknown))


def in_known_language(docs: DataFrame, net: ByteNet, least: float = 0.3, text: str = "text") -> DataFrame:
    """The documents whose language is known with at least a score of ``least``.

    A network that knows no language would drop every document, so it is an error
    unless no document has letters.
    """
    if not net.languages and not docs.where(F.col(text).rlike(LETTER)).isEmpty():
        raise ValueError("The network knows no language; it needs documents with labels to learn from.")
    found = free_name("found", docs)
    return identify(docs, net, found, text).where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= least)).drop(found)
