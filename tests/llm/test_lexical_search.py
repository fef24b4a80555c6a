"""The best documents of queries against a ranking of all documents, term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search
from ledgerlens.llm.lexical_search import rank_documents
from tests.llm.texts import no_documents, odd_documents


def terms_of(text):
    runs = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in runs]


def full_ranking(docs, queries, k=10):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_all = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_all
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms_of(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("entries, characters", [(500_000, 4_000_000), (40, 4_000_000), (300, 500)])
def test_equals_full_ranking(spark, monkeypatch, entries, characters):
    """Few different words of very unequal frequency, made up for the test: many ties and repeated texts."""
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "GROUP_CHARACTERS", characters)
    pick = random.Random(entries + characters)
    words = [f"W{n}" if n % 3 else f"é{n}x" for n in range(120)]
    often = [1 / (n + 1) for n in range(120)]
    texts = [" ".join(pick.choices(words, often, k=pick.choice([1, 3, 9, 40, 200]))) for _ in range(600)]
    texts += texts[:40] + ["w0 " * 3000, "W0", "w0", None, "", "..."]
    queries = [(n, " ".join(pick.choices(words, k=pick.choice([1, 2, 5, 30])))) for n in range(40)]
    queries += [(40, "w0"), (41, "unseen"), (42, None), (43, "w1, W1 w1"), (44, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    found = rank_documents(docs, spark.createDataFrame(queries, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == full_ranking(list(enumerate(texts)), queries)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    queries = docs.selectExpr("'q' AS item_id", "text").where("text LIKE 'server%'").limit(1)
    expected = full_ranking([(r["doc_id"], r["text"]) for r in docs.where("doc_id IS NOT NULL").collect()], [tuple(queries.first())])
    assert sorted(map(tuple, rank_documents(docs, queries).collect())) == expected
    assert rank_documents(no_documents(spark), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
