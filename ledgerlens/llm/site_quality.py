"""Quality of documents, judged by their text and by the site they come from.

A logistic model of text statistics, fitted to labelled documents, gives the evidence of each
document. Sites form a hierarchy, such as hosts and the paths below them. Grouped sums give
every site's share of good documents, shrunk towards the site above it: one with few documents
says little of its own. How strongly to shrink comes from how much the sites of a level differ.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import find_words, text_bytes, text_slices

#: Labelled documents that the text model is fitted to, at most.
SAMPLE_ROWS = 50_000
RIDGE = 1.0
FITTING_TURNS = 25
#: Bounds for the number of documents that the site above is worth.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1e6
#: No probability is taken for more certain than this.
CERTAIN = 1e-4

UPPER, LOWER, DIGIT, SIGN, POINT, SPACE, OTHER = range(7)
KINDS = np.full(256, OTHER)
KINDS[65:91], KINDS[97:123], KINDS[48:58] = UPPER, LOWER, DIGIT
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[list(b"#*$%&|<>!@^_=+~\\/{}[]")] = SIGN
KINDS[list(b".,;:?'\"()-")] = POINT


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters, word length, repetition and length."""
    parts = [np.zeros((0, 10))]
    for _, part in text_slices(texts):
        data, offsets = text_bytes(part)
        words = find_words(part, lower=True)
        rows = len(part)
        row = np.repeat(np.arange(rows), np.diff(offsets))
        kinds = np.bincount(row * 7 + KINDS[data], minlength=rows * 7).reshape(rows, 7)
        total = np.maximum(kinds.sum(1), 1)
        count = np.diff(words.bounds)
        owner = np.repeat(np.arange(rows), count)
        # A word followed by the same one as elsewhere in the text repeats a pair.
        pairs = words.hashes[:-1] * np.uint64(31) + words.hashes[1:]
        same = owner[:-1] == owner[1:]
        order = np.lexsort((pairs[same], owner[:-1][same]))
        pairs, of = pairs[same][order], owner[:-1][same][order]
        repeated = np.bincount(of[1:][(pairs[1:] == pairs[:-1]) & (of[1:] == of[:-1])], minlength=rows)
        letters = np.maximum(kinds[:, UPPER] + kinds[:, LOWER], 1)
        parts.append(np.stack([
            kinds[:, UPPER] / letters, kinds[:, DIGIT] / total, kinds[:, SIGN] / total, np.sqrt(kinds[:, SIGN] / total),
            kinds[:, POINT] / total, kinds[:, OTHER] / total, np.log1p((total - kinds[:, SPACE]) / np.maximum(count, 1)),
            repeated / np.maximum(count, 1), np.log1p(count), 1 / (1 + count)], 1))
    return np.concatenate(parts)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, scales and weights (the constant last) of a ridge logistic regression, by Newton's method."""
    middle, scale = features.mean(0), features.std(0) + 1e-6
    x = np.column_stack([np.clip((features - middle) / scale, -8, 8), np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.full(x.shape[1] - 1, RIDGE), 1e-6)

    def loss(at: np.ndarray) -> float:
        z = x @ at
        return float(np.logaddexp(0, z).sum() - labels @ z + (penalty * at * at).sum() / 2)

    for _ in range(FITTING_TURNS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        while np.abs(move).max() > 1e-6 and loss(weights - move) > loss(weights):
            move /= 2
        weights -= move
        if np.abs(move).max() <= 1e-6:
            break
    return middle, scale, weights


def with_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` (doc_id, text and others) with `evidence`, how likely the text alone is good.

    Without labels of both kinds the evidence is the labels' share of good ones, or one half.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    describe = F.arrow_udf(
        lambda text: pa.array(list(text_features(text)), pa.list_(pa.float64())), "array<double>")
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.any_value("quality").alias("quality"), F.min("text").alias("text"))
        .select("doc_id", "quality", describe("text").alias("features")).orderBy("doc_id").toPandas())
    good = sample["quality"].to_numpy(float)
    if len(np.unique(good)) < 2:
        return docs.withColumn("evidence", F.lit(float(good.mean()) if len(good) else 0.5))
    shared = docs.sparkSession.sparkContext.broadcast(fit_logistic(np.stack(sample["features"].to_numpy()), good))

    @partial(F.arrow_udf, returnType="double")
    def evidence(text: pa.Array) -> pa.Array:
        middle, scale, weights = shared.value
        x = np.clip((text_features(text) - middle) / scale, -8, 8)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return docs.withColumn("evidence", evidence("text"))


def _strength(sites: DataFrame, parent: Column) -> float:
    """How many documents the site above is worth, from the spread of the sites' shares around it."""
    share = F.col("good") / F.col("n")
    spread, noise, rows = sites.where("n > 1").agg(
        F.sum(F.col("n") * (share - parent) ** 2), F.sum(parent * (1 - parent)), F.sum("n")).first()
    if not rows:
        return LEAST_STRENGTH
    usual = noise / max(sites.where("n > 1").count(), 1)
    between = max((spread - noise) / rows, usual / MOST_STRENGTH)
    return float(min(max(usual / between - 1 if between else MOST_STRENGTH, LEAST_STRENGTH), MOST_STRENGTH))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(CERTAIN)), F.lit(1 - CERTAIN))
    return F.ln(p / (1 - p))


def judge_sites_and_texts(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5) -> DataFrame:
    """One row per document: doc_id, evidence, host_share, path_share, quality and kept.

    `labels` has doc_id and quality (0 or 1). `host` and `path` name the document's site and the part
    of it. Their shares leave out the document itself, so its evidence counts once. quality
    joins all three; kept is quality >= `least`. A NULL host or path is a site of its own. A NULL
    text is an empty one. Repeated rows are judged each; other columns are ignored.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    scored = stored(with_evidence(rows, labels).drop("text"), "evidence")
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    rows_all, good_all = paths.agg(F.sum("n"), F.sum("good")).first()
    prior = F.lit(good_all / rows_all if rows_all else 0.5)
    host_strength = _strength(hosts, prior)
    above = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = paths.join(above, "host")
    path_strength = _strength(sites, (F.col("host_good") + host_strength * prior) / (F.col("host_n") + host_strength))
    sites = stored(sites, "sites")

    own = F.col("evidence")
    host_share = (F.col("host_good") - own + host_strength * prior) / (F.col("host_n") - 1 + host_strength)
    path_share = (F.col("good") - own + path_strength * F.col("host_share")) / (F.col("n") - 1 + path_strength)
    odds = _log_odds(own) + _log_odds(F.col("path_share")) - _log_odds(prior)
    return (
        scored.join(sites, ["host", "path"]).withColumn("host_share", host_share).withColumn("path_share", path_share)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select("doc_id", "evidence", "host_share", "path_share", "quality", (F.col("quality") >= least).alias("kept")))
