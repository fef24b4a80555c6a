"""A mixture of documents whose domains have given shares of all tokens.

Documents belong to domains softly: a naive Bayes model of telling words, counted on
labelled documents, gives each the probability of every domain. Projected gradient
descent then finds how often to take each document so that the expected tokens of the domains
come nearest to their targets. A turn sums over a Spark table, and only one number per
domain reaches the driver.

Everything is built from DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Labelled documents that the words are counted on, at most.
SAMPLE_ROWS = 10_000
TELLING_WORDS = 256
#: What a word must tell about the domain of a document that holds it, in nats. Common words tell
#: a little each, but always together, so their sum would drown the others.
LEAST_TOLD = 0.2
#: What it must tell about all labelled documents together, so that it is no accident.
LEAST_TOLD_BY_ALL = 12.0
#: White space ends a token, and so does the change between letters or digits and signs.
BETWEEN = r"\s+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}\s])"
#: Memberships have two decimals, so few different ones occur and equal ones are summed first.
DECIMALS = 2
TURNS = 40
CLOSE = 1e-5


def _tokens(text: Column) -> Column:
    return F.split(F.lower(text), BETWEEN)


class Domains(NamedTuple):
    """Logarithms: how usual each domain is, the same among documents without any telling word, and
    what each telling word adds."""

    usual: list[float]
    silent: list[float]
    words: dict[str, list[float]]


def telling_words(docs: DataFrame, labels: DataFrame, domains: list[str]) -> Domains:
    """Count the words of labelled documents. `docs` has doc_id and text, `labels` doc_id and domain."""
    chosen = (
        labels.where("doc_id is not null").where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.max("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    sample = stored(
        docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.any_value("domain").alias("domain"), F.min("text").alias("text"))
        .select("domain", F.array_distinct(_tokens(F.col("text"))).alias("words")), "labelled")
    rows = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    total = sum(rows.values())
    if not total:
        return Domains([0.0] * len(domains), [0.0] * len(domains), {})
    counts = [F.count_if(F.col("domain") == name).cast("double").alias(f"n{k}") for k, name in enumerate(domains)]
    seen = sample.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("word").agg(
        F.count("*").alias("n"), *counts)
    # How far the domains' shares among the word's documents are from their usual shares.
    told = reduce(lambda a, b: a + b, (
        F.when(F.col(f"n{k}") > 0, F.col(f"n{k}") * F.ln(F.col(f"n{k}") * total / (F.col("n") * max(rows.get(name, 0), 1)))).otherwise(0.0)
        for k, name in enumerate(domains)))
    best = seen.where((told >= LEAST_TOLD * F.col("n")) & (told >= LEAST_TOLD_BY_ALL)).orderBy(F.desc(F.round(told, 6)), "word").limit(TELLING_WORDS).collect()

    # Only words that are there count: a short text lacks most words, whatever its domain.
    words = {
        row["word"]: [log((row[f"n{k}"] / row["n"] * total + 0.5) / (rows.get(name, 0) + 0.5)) for k, name in enumerate(domains)]
        for row in best}

    def shares(count: dict[str, int]) -> list[float]:
        return [log((count.get(name, 0) + 0.5) / (sum(count.values()) + 0.5 * len(domains))) for name in domains]

    without = sample.where(~F.arrays_overlap("words", F.array(*map(F.lit, words)))) if words else sample
    return Domains(shares(rows), shares({r["domain"]: r["count"] for r in without.groupBy("domain").count().collect()}), words)


def with_memberships(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """Rows (row, doc_id, tokens, membership): the document, its length and its domains' probabilities."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    usual, silent, words = telling_words(docs.select("doc_id", text.alias("text")), labels, domains)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _tokens(text).alias("words"))
    rows = rows.withColumn("tokens", F.size(F.array_remove("words", "")).cast("long"))
    sums = F.array(*map(F.lit, silent))
    if words:
        known = F.create_map(*(part for word, values in words.items() for part in (F.lit(word), F.array(*map(F.lit, values)))))
        rows = rows.withColumn("words", F.array_intersect("words", F.array(*map(F.lit, words))))
        told = F.aggregate("words", F.array(*map(F.lit, usual)), lambda s, word: F.zip_with(
            s, F.element_at(known, word), lambda a, b: a + b))
        sums = F.when(F.size("words") > 0, told).otherwise(sums)
    rows = rows.withColumn("sums", sums).withColumn("powers", F.transform("sums", lambda x: F.exp(x - F.array_max("sums"))))
    whole = F.aggregate("powers", F.lit(0.0), lambda s, x: s + x)
    return rows.select("row", "doc_id", "tokens", F.transform("powers", lambda x: F.round(x / whole, DECIMALS)).alias("membership"))


def _rate(membership: Column, moves: list[list[float]]) -> Column:
    """Where the descent's moves so far have taken a document's rate, from 1 and never below 0."""
    steps = F.array(*(F.array(*map(F.lit, move)) for move in moves)).cast("array<array<double>>")
    return F.aggregate(steps, F.lit(1.0), lambda rate, move: F.greatest(F.lit(0.0), rate - F.aggregate(
        F.zip_with(membership, move, lambda p, x: p * x), F.lit(0.0), lambda s, x: s + x)))


def fit_rates(points: DataFrame, targets: list[float]) -> Column:
    """The rate for each row of `points` (tokens, membership), as an expression on membership.

    Minimises the squared gaps between the domains' tokens and their targets, each relative to what
    the domain holds. The mixture is as long as all documents together.
    """
    cells = stored(points.groupBy("membership").agg(F.sum("tokens").cast("double").alias("tokens")), "cells")

    def held(rate: Column) -> list[float]:
        return [x or 0.0 for x in cells.agg(*(
            F.sum(F.col("tokens") * F.col("membership")[k] * rate) for k in range(len(targets)))).first()]

    there = held(F.lit(1.0))
    total = sum(there)
    moves: list[list[float]] = []
    now = there
    for _ in range(TURNS if total else 0):
        moves.append([(x - goal * total) / have if have else 0.0 for x, goal, have in zip(now, targets, there)])
        before, now = now, held(_rate(F.col("membership"), moves))
        if max(abs(a - b) for a, b in zip(now, before)) < CLOSE * total:
            break
    return _rate(F.col("membership"), moves)


def _copies(rate: Column) -> Column:
    """A whole number that is `rate` on average, decided by doc_id."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mixture")), 11) / float(1 << 53)
    return F.floor(rate + draw).cast("int")


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, tokens, membership (domain to probability), rate and copies.

    `targets` gives each domain's share of the mixture; `labels` names the domain of some documents.
    rate is how often to take the document on average, copies how often it is taken. A NULL or empty text
    has no tokens and belongs where documents without telling words do. Rows with equal doc_id have equal draws. Without
    labels the domains are equally likely. Other columns are ignored.
    """
    names = list(targets)
    points = stored(with_memberships(docs.select("doc_id", "text"), labels, names).drop("row"), "members")
    rate = fit_rates(points, list(targets.values()))
    return points.withColumn("rate", rate).select(
        "doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "membership").alias("membership"),
        "rate", _copies(F.col("rate")).alias("copies"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The rows of `docs`, each as often as mixing_rates takes it."""
    points = stored(with_memberships(docs, labels, list(targets)), "members")
    copies = _copies(fit_rates(points, list(targets.values())))
    return points.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
