"""Operators on documents against plain Python versions, odd rows included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import mixing, packing, perplexity, sanitise, sharding, site_quality, toxicity
from tests.llm.texts import no_documents, odd_documents


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def in_order(rows):
    return sorted(rows, key=repr)


def rule_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed)


def test_quality_rules(spark):
    docs = odd_documents(spark)
    found = perplexity.judge_documents(docs).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert in_order((r["doc_id"], *(r[c] for c in columns)) for r in found) == in_order((i, *rule_counts(t)) for i, t in pairs(docs))
    assert not any(r["kept"] and r["base_failed"] for r in found)


@pytest.mark.parametrize("common", [perplexity.COMMON, 1000])
def test_every_ngram_keeps_its_own_probability(spark, common):
    pick = np.random.default_rng(3)
    words = ["".join(map(chr, pick.integers(0x4E00, 0x5E00, 6))) for _ in range(30_000)]
    texts = [" ".join(words[i : i + 100] + ["common"] * 50) for i in range(0, len(words), 100)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    counts = Counter(w for text in [*texts, texts[0]] for w in text.split())
    model = {r["gram"]: r["p"] for r in perplexity.ngram_probabilities(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}

    def loss(text):
        padded = [f"\x02\x02\x02{w}\x03" for w in text.split()]
        return -sum(np.log(model[w[i : i + 4]]) for w in padded for i in range(len(w) - 3))

    found = perplexity.scored_texts(docs, perplexity.fit_model(docs, common)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert r["statistics"]["log_loss"] == pytest.approx(loss([*texts, texts[0]][r["doc_id"]]), rel=1e-9)


def test_a_noisy_source_does_not_widen_the_band(spark):
    """All texts are made up; every sixth one is noise on purpose."""
    pick = np.random.default_rng(5)
    words = ["".join(pick.choice(list("aeiounrst"), pick.integers(2, 9))) for _ in range(2000)]
    rows = []
    for i in range(600):
        n = int(pick.integers(80, 200))
        noise = ["".join(map(chr, pick.integers(33, 127, 6))) for _ in range(n)]
        rows.append((i, "en", " ".join(noise if i % 6 == 0 else pick.choice(words, n))))
    found = perplexity.judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    assert not any(r["kept"] for r in found if r["doc_id"] % 6 == 0)
    assert sum(r["kept"] for r in found) >= 495


def test_packing_loses_nothing(spark):
    docs, folder = odd_documents(spark), os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = [(i, [*tokenizer.encode(t, add_special_tokens=False).ids, 0]) for i, t in pairs(docs)]
    expected = []
    for i, own in ids:
        start = 0
        for piece in range(-(-len(own) // 2048)):
            length = (len(own) - 1) % 2048 + 1 if not piece else 2048
            part = np.array(own[start : start + length], "<u4").tobytes()
            expected.append((i, piece, start, length, zlib.crc32(part)))
            start += length
    found = packing.pack_documents(docs, folder).collect()
    assert in_order(tuple(r)[:5] for r in found) == in_order(expected)
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert sum(p[1] for p in parts) <= 2048
    assert len(places) == -(-sum(len(own) for _, own in ids) // 2048)


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    spans = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 8 <= len(digits) <= 15):
                continue
            spans.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(spans)


def test_personal_data(spark):
    docs = odd_documents(spark)
    found = sanitise.find_personal_data(docs).collect()
    assert in_order((r["doc_id"], r["base_spans"]) for r in found) == in_order((i, base_spans(t)) for i, t in pairs(docs))
    masked = sanitise.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert not masked.where("text like '%user@example.com%' or text like '%555-3138%'").count()


def test_words_that_reveal_a_person_are_masked(spark):
    """The person, the address and all sentences are made up."""
    rows = [(i, f"note {i}: the falconer Quillfeather writes from quill@example.com about letter {i * 7}") for i in range(6)]
    rows += [(10 + i, f"note {i}: the reader writes about letter {i * 3} and the weather") for i in range(60)]
    masked = sanitise.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 6")
    texts = [r["text"] for r in masked.collect()]
    assert all("Quillfeather" not in t and "quill@" not in t and "about letter" in t for t in texts)


def test_copies_of_a_text_do_not_hide_a_revealing_word(spark):
    """The person, the address and all sentences are made up."""
    rows = [(i, f"note {i}: the falconer Quillfeather writes from quill@example.com about letter {i * 7}") for i in range(3)]
    rows += [(10 + i, f"note {i}: the reader writes about letter {i * 3} and the weather") for i in range(2000)]
    rows += [(5000 + i, rows[0][1]) for i in range(1000)]
    masked = sanitise.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert not masked.where("text like '%Quillfeather%'").count()


def test_revealing_words_are_masked_in_the_whole_text(spark):
    """The person, the address and all sentences are made up."""
    filler = "the reader writes about the weather and the long road home " * 5
    rows = [(i, f"Mr Qiu of street {i} came. {filler} Ask qx@example.com, please. {filler} So said QIU again.") for i in range(4)]
    rows += [(10 + i, f"mr reader of street {i} came. {filler} ask again, please; so said com example") for i in range(300)]
    masked = sanitise.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 10")
    assert {r["text"] for r in masked.collect()} == {
        f"Mr [TERM] of street {i} came. {filler} Ask [EMAIL], please. {filler} So said [TERM] again." for i in range(4)}


def test_shards_hold_equal_rows(spark):
    docs = odd_documents(spark)
    found = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], 4).collect()
    assert in_order((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == in_order(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in pairs(docs))
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == [0, 1, 2, 3] and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts and labels made up for the test: rude ones have an inflected made-up insult, poor ones signs."""
    pick = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{n}" for n in pick.integers(0, 300, pick.integers(30, 200))]
        kind = i % 6
        if kind == 0:
            words[int(pick.integers(len(words)))] = "grumblor" + "abcdefgh"[int(pick.integers(8))]
        if kind == 1:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), "en", f"s{i % 3}", 1))
        labels.append((i, int(kind != 1), int(kind == 0)))
    return (spark.createDataFrame(rows, no_documents(spark).schema).repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_toxicity_of_documents_not_learned_from(spark, labelled):
    docs, labels = labelled
    scores = toxicity.score_documents(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    held = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in held) >= 0.97 * len(held)
    assert scores.count() == 600 and not scores.where("score not between 0 and 1").count()


def test_gradient_of_the_network():
    random = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in toxicity.new_weights().items()}
    inputs, valid = random.normal(size=(5, 3, 3)), np.ones((5, 3), bool)
    valid[3:, 0] = False
    labels = np.array([1, 0, 1])

    def loss():
        z = toxicity.run_network(weights, inputs, valid).astype(np.float64)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    slopes = toxicity.gradient(weights, inputs, valid, labels)
    for name, slope in slopes.items():
        at = (0,) * slope.ndim
        weights[name][at] += 1e-2
        above = loss()
        weights[name][at] -= 2e-2
        below = loss()
        weights[name][at] += 1e-2
        assert abs((above - below) / 2e-2 - slope[at]) < 2e-4, name


def test_site_quality(spark, labelled):
    docs, labels = labelled
    found = site_quality.judge_sites_and_texts(docs, labels, F.col("source"), F.col("lang"))
    rows = found.join(labels.withColumnRenamed("quality", "label"), "doc_id").collect()
    assert len(rows) == 600 and sum(r["kept"] == bool(r["label"]) for r in rows) >= 0.98 * len(rows)


def test_mixture_meets_its_targets(spark, labelled):
    docs, labels = labelled
    domains = labels.selectExpr("doc_id", "case when toxic = 1 then 'rude' when quality = 0 then 'poor' else 'good' end domain")
    targets = {"good": 0.8, "poor": 0.15, "rude": 0.05}
    rows = mixing.mixing_rates(docs, domains, targets).collect()
    held = {name: sum(r["tokens"] * r["rate"] * r["membership"][name] for r in rows) for name in targets}
    assert all(abs(held[name] / sum(held.values()) - share) < 0.01 for name, share in targets.items())
    mixed = mixing.mix_documents(docs, domains, targets)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    domains = labels.selectExpr("doc_id", "case toxic when 1 then 'a' when 0 then 'b' end domain")
    folder = os.environ["TOKENIZER_DIR"]
    for docs in (odd_documents(spark), no_documents(spark)):
        rows = docs.count()
        for labelled in (labels, labels.limit(0)):
            assert toxicity.score_documents(docs, labelled, F.lit(False)).count() == rows
            assert site_quality.judge_sites_and_texts(docs, labelled, F.col("source"), F.col("lang")).count() == rows
        assert mixing.mixing_rates(docs, domains, {"a": 0.5, "b": 0.5}).count() == rows
        assert perplexity.keep_good_documents(docs).columns == docs.columns
    assert perplexity.judge_documents(docs).count() == sanitise.find_personal_data(docs).count() == 0
    assert packing.pack_documents(docs, folder).count() == sharding.hilbert_shards(docs, ["lang", "n_chars"]).count() == 0


def test_long_white_space_is_packed():
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_100_000 + "b"
    ids = packing.token_ids(text, folder)
    assert ids[-1] == 0
    assert Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).decode(ids[:-1].tolist()) == text


def test_quality_filter_leaves_other_columns_alone(spark):
    """Columns named like the filter's own ones; every text is in a language of its own."""
    text = " ".join(f"word{n}" for n in range(40))
    rows = [(i, text, f"l{i}", i, "x", 0.5, "s") for i in range(30)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, text_id long, text_lang string, middle double, statistics string")
    assert sorted(map(tuple, perplexity.keep_good_documents(docs).collect())) == rows
