"""License names and notices against a plain search word by word."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.license_texts import NAMES, NOTICES
from ledgerlens.llm.licenses import scan_licenses
from tests.llm.texts import no_documents, odd_documents


def words_of(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def expected_row(doc_id, text):
    words = words_of(text)
    places = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    starts = [i for i, _ in places]
    return doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def made_up_texts():
    """Texts made up for the test from words of license names, so that names begin, break off and overlap."""
    pick = random.Random(5)
    words = "mit MIT apache License license, general public. GNU licenses é1 cc by".split()
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 3, 30, 300]))) for _ in range(80)]
    return texts + ["MIT License\n" * 5000, "mit-license", "mitlicense", "mit élicense", "general public mit license", "mit\x7flicense"]


def test_places_of_names(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, run string").repartition(5)
    docs = docs.union(odd_documents(spark).select("doc_id", "text", "lang"))
    found = scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    expected = [expected_row(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert scan_licenses(no_documents(spark)).count() == 0


def test_changed_notices(spark):
    pick = random.Random(6)
    rows = [(0, "Available under CC BY-NC 4.0.", "cc-by-nc"), (1, "Creative Commons Attribution 4.0 International", "cc-by"), (2, "cc by chance", "")]
    for label, text in NOTICES.items():
        words = text.split()
        del words[len(words) // 2]
        words.insert(len(words) // 4, "really")
        noise = [f"w{pick.random()}" for _ in range(50)]
        rows.append((len(rows), " ".join(noise + words + noise), label))
        rows.append((len(rows), " ".join(words[: len(words) // 5]), ""))
        rows.append((len(rows), " ".join(noise + words + noise + words), label))
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    assert [(i, found[i]["labels"]) for i, _, _ in rows] == [(i, label) for i, _, label in rows]
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.8) == (r["labels"] != "") for r in found.values())
