"""Document quality by attention over passages, learnt from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PASSAGE_WORDS = 64
# Classes of bytes; all bytes of characters beyond ASCII are one class.
SPACE, LINE = 0, 1
CLASSES = (b" \t\v\f", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"?!", b"'\"-()", b"|", b"#$%&*@^~", b"<>{}[]=+/\\_`")
KINDS = len(CLASSES) + 2
CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES):
    CLASS_OF[np.frombuffer(_members, np.uint8)] = _number
CLASS_OF[128:] = len(CLASSES) + 1
FEATURES = KINDS * KINDS + 3


def encode(text: bytes) -> np.ndarray:
    """One row of features for each passage of 64 words, over the whole text.

    The features say how often a byte of one class follows one of another, how often a
    word repeats the one before it, how long words are, and how full the passage is.
    A text without words is one empty passage.
    """
    kinds = CLASS_OF[np.frombuffer(text, np.uint8)]
    solid = kinds > LINE
    starts = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    firsts = starts[::PASSAGE_WORDS]
    sizes = np.diff(np.append(firsts, len(kinds)))
    passages = len(firsts)
    passage = np.repeat(np.arange(passages), sizes)[:-1] * KINDS**2
    pairs = kinds[firsts[0] : -1] * KINDS + kinds[firsts[0] + 1 :]
    share = np.bincount(passage + pairs, minlength=passages * KINDS**2).reshape(passages, -1) / sizes[:, None]

    heads = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), np.uint8), 8)[starts].copy().view(np.int64).ravel()
    of_word = np.arange(len(starts)) // PASSAGE_WORDS
    words = np.bincount(of_word)
    repeats = np.bincount(of_word[1:], heads[1:] == heads[:-1], minlength=passages) / words
    rest = np.stack([repeats, np.log1p(sizes / words) / 3, words / PASSAGE_WORDS], 1)
    return np.hstack([np.sqrt(share), rest]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Attention:
    """A small network: encode passages, weigh them by gated attention, judge their sum."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents; ``starts`` says where each one's passages begin in x."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        coded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(coded @ w["content"]), sigmoid(coded @ w["gate"])
        raw = (content * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * coded, starts)
        return {"coded": coded, "content": content, "gate": gate, "attention": attention, "pooled": pooled, "sizes": sizes, "score": sigmoid(pooled @ w["judge"] + w["judge_bias"])}

    def gradient(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - label) / len(label)
        to_pooled = np.repeat(error[:, None] * w["judge"], f["sizes"], axis=0)
        pull = (to_pooled * f["coded"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["attention"] * pull, starts), f["sizes"])
        to_raw = f["attention"] * (pull - mean)
        joined = to_raw[:, None] * w["attend"]
        to_content = joined * f["gate"] * (1 - f["content"] ** 2)
        to_gate = joined * f["content"] * f["gate"] * (1 - f["gate"])
        to_coded = f["attention"][:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_coded *= 1 - f["coded"] ** 2
        return {
            "encode": x.T @ to_coded,
            "encode_bias": to_coded.sum(0),
            "content": f["coded"].T @ to_content,
            "gate": f["coded"].T @ to_gate,
            "attend": (f["content"] * f["gate"]).T @ to_raw,
            "judge": f["pooled"].T @ error,
            "judge_bias": error.sum(keepdims=True),
        }


def train(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, epochs: int = 60, batch: int = 64, rate: float = 0.005, decay: float = 1e-4, seed: int = 5) -> Attention:
    """Fit the network to documents given as passage features (Adam on the log loss)."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "content": (width, width), "gate": (width, width), "attend": (width,), "judge": (width,), "judge_bias": (1,)}
    model = Attention({k: draw.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in shapes.items()})
    if len(labels):
        mean = np.clip(labels.mean(), 0.01, 0.99)
        model.weights["judge_bias"] += np.log(mean / (1 - mean))
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(labels))
        for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
            some = [bags[i] for i in chosen]
            starts = np.concatenate([[0], np.cumsum([len(b) for b in some])[:-1]])
            step += 1
            for k, g in model.gradient(np.vstack(some), starts, labels[chosen]).items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] -= rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 4000) -> Attention:
    """Learn from at most ``most_labels`` labelled documents, drawn by a hash of doc_id.

    labels: ``doc_id`` and ``label`` (0 or 1); rows with a NULL in either are ignored, and
    a doc_id labelled both ways counts as 0.  Without labelled documents every document
    scores about one half.
    """
    drawn = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_labels)
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [encode(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(made, pa.binary())], ["doc_id", "label", "passages"])

    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        .join(F.broadcast(drawn), "doc_id")
        .select(F.col("doc_id").cast("long"), F.col("label").cast("double"), "text")
        .mapInArrow(each, "doc_id long, label double, passages binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("passages", "ascending")])
    )
    bags = [np.frombuffer(passages.as_buffer(), np.float32).reshape(-1, FEATURES) for passages in rows["passages"]]
    return train(bags, rows["label"].to_numpy())


def score(docs: DataFrame, model: Attention) -> DataFrame:
    """The columns of docs plus ``score``, the probability that a document is good.

    The whole text counts and nothing else does.  NULL and empty texts are one empty
    passage and get that passage's score.  A column of docs named score is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != "score"]
    types = dict(docs.dtypes)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.schema.get_field_index("text")
            scores = [float(sent.value.forward(encode((t.as_py() or "").encode()), np.array([0]))["score"][0]) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(each, ", ".join(f"`{c}` {types[c]}" for c in kept) + ", score double")


def accepted(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``least``."""
    return score(docs, fit(docs, labels)).where(F.col("score") >= least).select(docs.columns)
