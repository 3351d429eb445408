"""Document quality from attention over passages, learned from document labels alone.

A document is a bag of passages of ``PASSAGE`` bytes; a label says something about the bag, not about
a passage.  Every passage is encoded (how often each pair of character classes follows one another,
and how varied its text is), gated attention learns which passages matter, and the weighted sum of
the encodings gives the score.  The model is a few thousand numbers, fitted on a bounded sample of
labelled documents; scoring reads every passage of every document in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import map_arrow, read_corpus, slices

PASSAGE = 512
#: Labelled documents that the fit uses at most, and the longest text among them.
SAMPLE_DOCS, SAMPLE_CHARS = 4000, 100_000
#: Scores from here on predict label 1.
ACCEPT = 0.3
#: Each character is a class of its own; letters, digits and the rest make up four more.
ALONE = b" \n.,|!#$%&*\"'-:;()/=<>_"
HIDDEN, ATTENTION = 24, 12


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        table[b] = (ALONE.index(b) if b in ALONE else len(ALONE) + (
            0 if b > 127 or "a" <= c <= "z" else 1 if "A" <= c <= "Z" else 2 if c.isdigit()
            else 3))
    return table


CLASS = _classes()
CLASSES = int(CLASS.max()) + 1
FEATURES = CLASSES * CLASSES + 2


def passages(text: bytes) -> np.ndarray:
    """One row of features per passage; an empty text is one empty passage."""
    n = max(1, -(-len(text) // PASSAGE))
    size = np.full(n, PASSAGE)
    size[-1] = len(text) - PASSAGE * (n - 1)
    out = np.zeros((n, FEATURES), np.float32)
    if not text:
        return out
    data = np.frombuffer(text, np.uint8)
    pair = CLASS[data[:-1]] * CLASSES + CLASS[data[1:]]
    row = np.arange(len(pair)) // PASSAGE
    counts = np.bincount(row * (FEATURES - 2) + pair, minlength=n * (FEATURES - 2))
    out[:, :-2] = np.sqrt(counts.reshape(n, -1) / size[:, None])
    grams = np.zeros(n * PASSAGE, np.uint32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    for i in range(4):
        grams[:len(data)] = grams[:len(data)] << np.uint32(8) | padded[i:i + len(data)]
    ordered = np.sort(grams.reshape(n, PASSAGE), axis=1)
    out[:, -2] = ((ordered[:, 1:] != ordered[:, :-1]).sum(1) + 1) / np.minimum(size + 1, PASSAGE)
    out[:, -1] = size / PASSAGE
    return out


@dataclass
class QualityModel:
    """Weights of the passage encoder, the two attention gates and the score."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, seed: int) -> QualityModel:
        draw = np.random.default_rng(seed)
        sizes = {"encode": (FEATURES, HIDDEN), "content": (HIDDEN, ATTENTION),
                 "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,)}
        weights = {k: draw.normal(0, size[0] ** -0.5, size) for k, size in sizes.items()}
        return cls(weights | {"shift": np.zeros(HIDDEN), "prior": np.zeros(1)})

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for passages ``x`` of the documents that begin at rows ``first``."""
        w, doc = self.weights, np.repeat(np.arange(len(first)), np.diff(first, append=len(x)))
        h = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (content * gate) @ w["attend"]
        a = np.exp(logit - np.maximum.reduceat(logit, first)[doc])
        a /= np.add.reduceat(a, first)[doc]
        z = np.add.reduceat(a[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["prior"], -30, 30)))
        return {"doc": doc, "h": h, "content": content, "gate": gate, "a": a, "z": z,
                "score": score}

    def gradient(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, s = self.weights, self.forward(x, first)
        error = (s["score"] - y) / len(y)
        to_z = error[s["doc"], None] * w["score"]
        to_a = ((s["h"] - s["z"][s["doc"]]) * to_z).sum(1) * s["a"]
        mixed = to_a[:, None] * w["attend"]
        to_content = mixed * s["gate"] * (1 - s["content"] ** 2)
        to_gate = mixed * s["content"] * s["gate"] * (1 - s["gate"])
        to_h = s["a"][:, None] * to_z + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_h *= 1 - s["h"] ** 2
        return {"encode": x.T @ to_h, "shift": to_h.sum(0), "content": s["h"].T @ to_content,
                "gate": s["h"].T @ to_gate, "attend": (s["content"] * s["gate"]).T @ to_a,
                "score": s["z"].T @ error, "prior": error.sum(keepdims=True)}


def fit_model(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1200,
              batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 11) -> QualityModel:
    """Fit by Adam on shuffled batches of documents; without documents every score is a half."""
    model, draw = QualityModel.start(seed), np.random.default_rng(seed)
    if not bags:
        model.weights["score"][:] = 0
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square, turn = {k: np.zeros_like(v) for k, v in model.weights.items()}, 0
    epochs = -(-steps * min(batch, len(bags)) // len(bags)) if bags else 0
    for epoch in range(epochs):
        order = draw.permutation(len(bags))
        for start in range(0, len(bags), batch):
            chosen = order[start:start + batch]
            sizes = [len(bags[i]) for i in chosen]
            x = np.concatenate([bags[i] for i in chosen]).astype(np.float64)
            turn += 1
            step = model.gradient(x, np.cumsum([0] + sizes[:-1]), labels[chosen])
            for k, g in step.items():
                g = g + decay * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model.weights[k] -= rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** turn)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** turn)) + 1e-8)
    return model


def held_out(key: Column) -> Column:
    """One fifth of the documents, by id; the fit never sees them."""
    return F.crc32(key.cast("string")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on at most ``sample`` labelled documents (``doc_id``, ``quality``) not held out.

    The sample is drawn by the hash of the id.  Rows without a label, and texts of more than
    ``SAMPLE_CHARS`` characters, are not used for fitting.
    """
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)) \
        .select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches):
        for part in slices(batches, 0):
            bags = [passages((t or "").encode()).astype(np.float16).tobytes()
                    for t in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), part.column(1)],
                                             ["bag", "quality"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS).select("text", "quality")
    rows = map_arrow(texts, encode, "bag binary, quality int").toArrow()
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES)
            for b in rows.column("bag").to_pylist()]
    order = sorted(range(len(bags)), key=lambda i: bags[i].tobytes())  # whatever order rows took
    quality = rows.column("quality").to_numpy()
    return fit_model([bags[i] for i in order], quality[order].astype(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text",
                  ) -> DataFrame:
    """``key`` (long) and ``score`` (0 to 1) of every document; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in slices(batches, 1, 1 << 20):
            bags = [passages((t or "").encode()) for t in part.column(1).to_pylist()]
            first = np.cumsum([0] + [len(b) for b in bags[:-1]])
            scores = sent.value.forward(np.concatenate(bags), first)["score"]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())],
                                             ["doc", "score"])

    return map_arrow(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")),
                     score, "doc long, score double").withColumnRenamed("doc", key)


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model fitted on labelled documents that are not held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = train_quality(docs, read_corpus(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
