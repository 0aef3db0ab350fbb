"""Language identification by a bidirectional gated recurrent network over bytes.

A text's UTF-8 bytes are cut into windows.  Two gated recurrent layers read each window,
one forwards and one backwards, and every byte gets a probability for each
language from both states.  A document's probabilities are the means over its bytes.
The network is trained here by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.samples import labelled_sample
from reelscope.llm.text_arrays import slices_by_bytes

WINDOW = 48
HIDDEN = 8
UNDETERMINED = "und"


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of each window, its length, its text) of a slice; the rest of a window is zero."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    sizes = np.diff(bounds)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(WINDOW, sizes[text] - place)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(text) else np.zeros(1, np.uint8)
    at = (bounds[text] + place)[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), length, text


def _run_layer(layer: tuple, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each column of ``data``; with ``keep``, also what backpropagation needs.

    Gates use tanh, scaled to lie between 0 and 1.
    """
    inputs, recurrent, candidate = layer
    h = np.zeros((len(data), HIDDEN), np.float32)
    states, kept = np.empty((data.shape[1], len(data), HIDDEN), np.float32), []
    for t in range(data.shape[1]):
        x = inputs[data[:, t]]
        gates = np.tanh(x[:, :2 * HIDDEN] + h @ recurrent)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ candidate)
        if keep:
            kept.append((h, gates, new))
        h = h + update * (new - h)
        states[t] = h
    return states, kept


def _backpropagate(layer: tuple, data: np.ndarray, kept: list, toward: np.ndarray) -> tuple:
    """Gradients of a layer's parameters from those of its states, last step first."""
    inputs, recurrent, candidate = layer
    d_inputs, d_recurrent, d_candidate = np.zeros_like(inputs), np.zeros_like(recurrent), np.zeros_like(candidate)
    d_h = np.zeros_like(toward[0])
    for t in range(len(kept) - 1, -1, -1):
        h, gates, new = kept[t]
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        d_h = d_h + toward[t]
        d_new = d_h * update * (1 - new ** 2)
        d_reset_h = d_new @ candidate.T
        d_gates = np.hstack([d_h * (new - h), d_reset_h * h]) * 2 * gates * (1 - gates)
        d_candidate += (reset * h).T @ d_new
        d_recurrent += h.T @ d_gates
        np.add.at(d_inputs, data[:, t], np.hstack([d_gates, d_new]))
        d_h = d_h * (1 - update) + d_reset_h * reset + d_gates @ recurrent.T
    return d_inputs, d_recurrent, d_candidate


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Parameters: two layers of three arrays each, then output weights and bias."""

    languages: list[str]
    parameters: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of language probabilities for each text of a slice; zeros for empty texts."""
        data, length, text = _windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(data), 4096):
            part, size = data[a:a + 4096], length[a:a + 4096]
            ahead, _ = _run_layer(self.parameters[:3], part)
            back, _ = _run_layer(self.parameters[3:6], part[:, ::-1])
            labels = _softmax(ahead @ self.parameters[6][:HIDDEN] + back[::-1] @ self.parameters[6][HIDDEN:]
                              + self.parameters[7])
            labels *= (np.arange(WINDOW)[:, None] < size)[:, :, None]
            np.add.at(totals, text[a:a + 4096], labels.sum(0))
        return totals / np.maximum(1, np.bincount(text, length, len(texts)))[:, None]


def train(texts: list[str], labels: list[str], steps: int = 350, batch: int = 384, rate: float = 0.02) -> LanguageModel:
    """Train on random windows, each language equally often, with Adam updates."""
    languages, rng = sorted(set(labels)), np.random.default_rng(4)
    parts = [(data, np.array([languages.index(x) for x in labels[row:row + len(part)]])[text])
             for row, part in slices_by_bytes(pa.array(texts, pa.string())) for data, _, text in [_windows(part)]]
    if len(languages) < 2 or not sum(len(y) for _, y in parts):
        zeros = [np.zeros(s, np.float32) for s in 2 * [(256, 3 * HIDDEN), (HIDDEN, 2 * HIDDEN), (HIDDEN, HIDDEN)]]
        return LanguageModel(languages, [*zeros, np.zeros((2 * HIDDEN, len(languages)), np.float32), np.zeros(len(languages), np.float32)])
    windows, target = (np.concatenate(x) for x in zip(*parts))
    members = [m for m in (np.flatnonzero(target == i) for i in range(len(languages))) if len(m)]
    shapes = 2 * [(256, 3 * HIDDEN), (HIDDEN, 2 * HIDDEN), (HIDDEN, HIDDEN)] + [(2 * HIDDEN, len(languages)), (len(languages),)]
    parameters = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(m, batch // len(members) + 1) for m in members])
        data, y = windows[chosen], target[chosen]
        inside = (data.T != 0)[:, :, None]
        ahead, kept_ahead = _run_layer(parameters[:3], data, keep=True)
        back, kept_back = _run_layer(parameters[3:6], data[:, ::-1], keep=True)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        error = _softmax(both @ parameters[6] + parameters[7])
        error[:, np.arange(len(y)), y] -= 1
        error = (error * inside / inside.sum()).astype(np.float32)
        toward = error @ parameters[6].T
        gradients = [*_backpropagate(parameters[:3], data, kept_ahead, toward[:, :, :HIDDEN]),
                     *_backpropagate(parameters[3:6], data[:, ::-1], kept_back, toward[::-1, :, HIDDEN:]),
                     np.tensordot(both, error, ([0, 1], [0, 1])), error.sum((0, 1))]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, parameters)


def train_on(docs: DataFrame, sample: int = 2000) -> LanguageModel:
    """Train on the text and lang of at most ``sample`` documents that have both."""
    rows = labelled_sample(docs, docs.where("lang is not null").select("doc_id", F.col("lang").alias("label")), sample)
    return train(rows["text"].to_pylist(), rows["label"].to_pylist())


def identify(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score> of a whole text: the likeliest language and its probability.

    A null text and one without a letter are ``und`` with score 0, and so is every
    text if the model has learned no language.
    """
    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        found = [model.probabilities(texts) for _, texts in slices_by_bytes(column)] if model.languages else []
        if not found:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(column), pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        chances = np.concatenate(found)
        lang = pa.array(np.array(model.languages, object)[chances.argmax(1)], pa.string())
        return pa.StructArray.from_arrays([lang, pa.array(np.clip(chances.max(1), 0, 1))], ["lang", "score"])
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(
        F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")))
