"""Toxicity scores from a small recurrent network that reads every part of a text.

Each word enters the network as what labelled documents say about the word itself and about
the character runs inside it, so inflected and misspelt forms count as well. A gated recurrent
network reads overlapping windows of words in both directions, and attention pools its states
into one value per window. A document scores as high as its worst window.

The network is trained with numpy on a bounded sample of labelled documents. All documents
are then scored in Spark tasks.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import find_words, mix, text_slices

#: Labelled documents that the network learns from, at most.
SAMPLE_ROWS = 6_000

WINDOW = 32
STEP = 16
UNITS = 8
RUN = 5
BUCKET_BITS = 20
FOLDS = 4
#: Counts for a word are mixed with as many documents of the usual kind.
PRIOR_ROWS = 4.0

TRAINING_STEPS = 600
BATCH = 128
CHOICES = 4
RATE = 0.01

Parameters = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """Distinct words of some texts: the bucket of each, and the buckets of its character runs."""

    inverse: np.ndarray
    buckets: np.ndarray
    runs: np.ndarray
    heads: np.ndarray


class Model(NamedTuple):
    """Evidence for each bucket of words and of character runs, and the network's weights."""

    words: np.ndarray
    runs: np.ndarray
    weights: Parameters


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of counts[i] places each, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def describe_words(words) -> Vocabulary:
    """Hash the distinct words and every run of characters in them, word ends included."""
    hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    lengths = words.ends[first] - words.starts[first]
    # One mark before each word and enough after it for a run at every place.
    sizes = np.maximum(lengths + 2, RUN)
    heads = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()) + RUN, np.uint64)
    data[_ragged(heads + 1, lengths)] = words.data[_ragged(words.starts[first], lengths)]
    runs = np.zeros(len(data) - RUN, np.uint64)
    for k in range(RUN):
        runs = runs << np.uint64(8) | data[k : k + len(runs)]
    counts = sizes - RUN + 1
    return Vocabulary(inverse, _bucket(hashes), _bucket(mix(runs[_ragged(heads, counts)])), np.cumsum(counts) - counts)


def _features(vocabulary: Vocabulary, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Three inputs for each distinct word: its own evidence, and the most and the mean of its runs."""
    if not len(vocabulary.buckets):
        return np.zeros((0, 3), np.float32)
    inside = runs[vocabulary.runs]
    counts = np.diff(np.append(vocabulary.heads, len(inside)))
    return np.stack([
        words[vocabulary.buckets], np.maximum.reduceat(inside, vocabulary.heads),
        np.add.reduceat(inside, vocabulary.heads) / counts], 1).astype(np.float32)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; each text with words has one at least."""
    counts = np.diff(bounds)
    each = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return bounds[text] + nth * STEP, text


def _inputs(features: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (word of the window, window, input) and which of these places hold a word."""
    at = starts + np.arange(WINDOW)[:, None]
    valid = at < ends
    return features[np.minimum(at, len(features) - 1)] * valid[..., None], valid


def new_weights(seed: int = 7) -> Parameters:
    random = np.random.default_rng(seed)
    weights = {"attention": random.normal(0, 0.3, 2 * UNITS), "out": random.normal(0, 0.3, 2 * UNITS), "bias": np.zeros(1)}
    for way in ("forward", "backward"):
        weights[f"{way}_in"] = random.normal(0, 0.5, (3, 3 * UNITS))
        weights[f"{way}_state"] = random.normal(0, 0.3, (UNITS, 3 * UNITS))
        weights[f"{way}_bias"] = np.zeros(3 * UNITS)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def run_network(weights: Parameters, inputs: np.ndarray, valid: np.ndarray, keep: list | None = None) -> np.ndarray:
    """One value per window. `keep` receives what the gradient needs."""
    steps, rows, _ = inputs.shape
    states = np.empty((steps, rows, 2 * UNITS), np.float32)
    for way, part in (("forward", slice(0, UNITS)), ("backward", slice(UNITS, None))):
        state = np.zeros((rows, UNITS), np.float32)
        for t in range(steps) if way == "forward" else reversed(range(steps)):
            given = inputs[t] @ weights[f"{way}_in"]
            given += weights[f"{way}_bias"]
            past = state @ weights[f"{way}_state"]
            gates = np.tanh((given[:, : 2 * UNITS] + past[:, : 2 * UNITS]) * np.float32(0.5))
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            stay, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * past[:, 2 * UNITS :])
            if keep is not None:
                keep.append((way, t, state, stay, reset, new, past[:, 2 * UNITS :]))
            state = new + stay * (state - new)
            states[t, :, part] = state
    attention = np.where(valid, states @ weights["attention"], np.float32(-1e9))
    attention = np.exp(attention - attention.max(0))
    attention /= attention.sum(0)
    values = states @ weights["out"]
    if keep is not None:
        keep.append((states, attention, values))
    return (attention * values).sum(0) + weights["bias"]


def gradient(weights: Parameters, inputs: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> Parameters:
    """The gradient of the mean logistic loss over some windows."""
    keep: list = []
    output = run_network(weights, inputs, valid, keep)
    states, attention, values = keep.pop()
    error = ((1 / (1 + np.exp(-output)) - labels) / len(labels)).astype(np.float32)
    found = {name: np.zeros_like(value) for name, value in weights.items()}
    to_value = attention * error
    to_attention = attention * (values - (attention * values).sum(0)) * error
    found["bias"][0] = error.sum()
    found["out"] = np.einsum("tb,tbh->h", to_value, states)
    found["attention"] = np.einsum("tb,tbh->h", to_attention, states)
    to_states = to_value[..., None] * weights["out"] + to_attention[..., None] * weights["attention"]
    carried = {"forward": 0.0, "backward": 0.0}
    for way, t, before, stay, reset, new, past in reversed(keep):
        down = to_states[t, :, :UNITS] if way == "forward" else to_states[t, :, UNITS:]
        down = down + carried[way]
        to_new = down * (1 - stay) * (1 - new * new)
        to_stay = down * (before - new) * stay * (1 - stay)
        to_reset = to_new * past * reset * (1 - reset)
        to_given = np.concatenate([to_stay, to_reset, to_new], 1)
        to_past = np.concatenate([to_stay, to_reset, to_new * reset], 1)
        found[f"{way}_in"] += inputs[t].T @ to_given
        found[f"{way}_bias"] += to_given.sum(0)
        found[f"{way}_state"] += before.T @ to_past
        carried[way] = down * stay + to_past @ weights[f"{way}_state"].T
    return found


def _best_windows(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The position of each text's highest value; -1 for texts without windows."""
    order = np.lexsort((values, text))
    best = np.full(texts, -1)
    best[text[order]] = order
    return best


def train_network(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> Parameters:
    """Fit the network to texts whose words have `features`; bounds[i] is the first word of text i.

    Every text is represented by its worst window, which is chosen anew a few times.
    """
    starts, text = _windows(bounds)
    ends = bounds[text + 1]
    highest = np.concatenate([
        _inputs(features, starts[k : k + 8192], ends[k : k + 8192])[0].sum(2).max(0) for k in range(0, len(starts), 8192)])
    weights, random = new_weights(), np.random.default_rng(11)
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(TRAINING_STEPS):
        if step % (TRAINING_STEPS // CHOICES) == 0:
            chosen = _best_windows(window_values(weights, features, starts, ends) if step else highest, text, len(labels))
            chosen = chosen[chosen >= 0]
        some = chosen[random.integers(0, len(chosen), BATCH)]
        slope = gradient(weights, *_inputs(features, starts[some], ends[some]), labels[text[some]])
        rate = RATE * (1 - 0.9 * step / TRAINING_STEPS)
        for name, value in slope.items():
            first[name] += 0.1 * (value - first[name])
            second[name] += 0.01 * (value * value - second[name])
            weights[name] -= (
                rate * first[name] / (1 - 0.9 ** (step + 1)) / (np.sqrt(second[name] / (1 - 0.99 ** (step + 1))) + 1e-6)
            ).astype(np.float32)
    return weights


def window_values(weights: Parameters, features: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    parts = [
        run_network(weights, *_inputs(features, starts[k : k + 2048], ends[k : k + 2048])) for k in range(0, len(starts), 2048)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def _evidence(counts: np.ndarray, share: float) -> np.ndarray:
    """How much likelier than usual a text is toxic that holds each bucket, as a logarithm."""
    toxic, clean = counts + PRIOR_ROWS * np.array([[share], [1 - share]])
    return ((np.log(toxic / clean) - np.log(share / (1 - share))) / 4).astype(np.float32)


def fit_model(texts: pa.Array, labels: np.ndarray) -> Model | None:
    """Learn from texts and their labels (1: toxic); None unless both labels occur.

    The network must not see evidence that its own text gave, so it is trained on evidence
    from the other folds of the sample.
    """
    if len(np.unique(labels)) < 2:
        return None
    folds = np.random.default_rng(5).permutation(len(labels)) % FOLDS
    size = 1 << BUCKET_BITS
    counts = {kind: np.zeros((FOLDS, 2, size), np.float32) for kind in ("words", "runs")}
    slices = []
    for first, part in text_slices(texts):
        words = find_words(part, lower=True)
        vocabulary = describe_words(words)
        slices.append((first, words.bounds, vocabulary))
        row = np.repeat(np.arange(len(part)), np.diff(words.bounds))
        distinct = max(len(vocabulary.buckets), 1)
        owner, word = np.divmod(np.unique(row * distinct + vocabulary.inverse), distinct)
        lengths = np.diff(np.append(vocabulary.heads, len(vocabulary.runs)))
        each = lengths[word] if len(word) else np.zeros(0, np.int64)
        runs = vocabulary.runs[_ragged(vocabulary.heads[word], each)] if len(word) else np.zeros(0, np.int64)
        for kind, at in (
            ("words", owner * size + (vocabulary.buckets[word] if len(word) else 0)), ("runs", np.repeat(owner, each) * size + runs)):
            text, bucket = np.divmod(np.unique(at), size)
            np.add.at(counts[kind], (folds[first + text], 1 - labels[first + text], bucket), 1)
    share = float(np.mean(labels))
    total = {kind: value.sum(0) for kind, value in counts.items()}
    tables = [{kind: _evidence(total[kind] - counts[kind][fold], share) for kind in counts} for fold in range(FOLDS)]
    features, bounds = [], [np.zeros(1, np.int64)]
    for first, own, vocabulary in slices:
        known = np.stack([_features(vocabulary, **table) for table in tables])
        fold = np.repeat(folds[first : first + len(own) - 1], np.diff(own))
        features.append(known[fold, vocabulary.inverse])
        bounds.append(own[1:] + bounds[-1][-1])
    if not bounds[-1][-1]:
        return None
    weights = train_network(np.concatenate(features), np.concatenate(bounds), labels)
    return Model(_evidence(total["words"], share), _evidence(total["runs"], share), weights)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """A score from 0 to 1 for each text; 0 without words."""
    scores = np.zeros(len(texts))
    for first, part in text_slices(texts):
        words = find_words(part, lower=True)
        if not len(words.hashes):
            continue
        vocabulary = describe_words(words)
        features = _features(vocabulary, model.words, model.runs)[vocabulary.inverse]
        starts, text = _windows(words.bounds)
        worst = np.full(len(part), -np.inf)
        np.maximum.at(worst, text, window_values(model.weights, features, starts, words.bounds[text + 1]))
        scores[first : first + len(part)] = 1 / (1 + np.exp(-worst))
    return scores


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> pa.Table:
    """Columns toxic and text of `rows` labelled documents at most, chosen by a hash of doc_id.

    A doc_id with several labels is toxic if one of them says so; one with several texts gives one.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (
        docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
        .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.any_value("toxic").alias("toxic"), F.min("text").alias("text"))
        .orderBy("doc_id").select("toxic", "text").toArrow())


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted.

    `labels` has doc_id and toxic (0 or 1). Rows for which the condition `held_out` on doc_id holds are
    never learned from. A NULL text or one without words scores 0, and so do all texts if the
    labels are of one kind only. Repeated rows are scored each; other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    sample = labelled_sample(docs, labels.where(~held_out))
    model = fit_model(
        sample.column("text").combine_chunks() if len(sample) else pa.array([], pa.string()),
        sample.column("toxic").to_numpy().astype(np.int64))
    if model is None:
        scores = F.lit(0.0)
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @partial(F.arrow_udf, returnType="double")
        def score(text: pa.Array) -> pa.Array:
            return pa.array(score_texts(text, shared.value))

        scores = score(F.col("text").cast("string"))
    return docs.select("doc_id", held_out.alias("held_out"), scores.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
