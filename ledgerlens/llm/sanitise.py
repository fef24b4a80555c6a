"""Personal data in documents, and the words beside it that give it away.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Masking those is not enough where a rare word in the same text points to the same person
in document after document. The corpus tells how much a word reveals: the information that it
carries about a value (their pointwise mutual information), as a share of all there is to know
(the information content of the value). Words beyond the threshold are spans of kind `term`.

Everything is built from DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Each kind's pattern, and a cheaper one without which a text has no match. A match that could
#: only start later in a run of the same characters would fail alike, so it is not tried.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[ -]?[0-9]){15,}+", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
WORD = r"[\p{L}\p{N}]+"

#: A word is masked if it tells this share of what there is to know about a value ...
DISCLOSURE = 0.9
#: ... and shares as many different texts with it.
SUPPORT = 3

SPAN = "struct<start:int,end:int,value:string>"


def _matches(text: Column, pattern: str | Column) -> tuple[Column, Column]:
    """All matches of a pattern and the text between them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def _spans(found: Column, between: Column) -> Column:
    """Position and value of each match; positions count characters."""
    steps = F.transform(found, lambda value, i: F.struct(
        F.length(F.get(between, i)).alias("gap"), F.length(value).alias("size"), value.alias("value")))

    def add(state: Column, step: Column) -> Column:
        start = state["end"] + step["gap"]
        span = F.struct(
            start.alias("start"), (start + step["size"]).alias("end"), step["value"].alias("value"))
        return F.struct((start + step["size"]).alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(steps, first, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    backwards = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), F.lit(0))
    digits = F.transform(backwards, lambda digit: F.ascii(digit) - 48)
    doubled = F.transform(digits, lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
        digit * 2 - F.when(digit > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def with_spans(docs: DataFrame) -> DataFrame:
    """Rows (row, text, text_id, email, ip, card, phone): the document and its spans of each kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    found = {}
    for kind, (pattern, needed) in PATTERNS.items():
        maybe = F.contains("text", F.lit(needed)) if needed else F.col("text").rlike(pattern)
        matches, between = _matches(F.when(maybe, F.col("text")), pattern)
        found |= {f"{kind}_found": matches, f"{kind}_between": between}
    rows = rows.withColumns(found | {"text_id": F.xxhash64("text", F.length("text"))})
    spans = {
        kind: F.when(F.size(f"{kind}_found") > 0, _spans(F.col(f"{kind}_found"), F.col(f"{kind}_between")))
        .otherwise(F.array().cast(f"array<{SPAN}>")) for kind in PATTERNS}
    rows = rows.select("row", "text", "text_id", *(value.alias(kind) for kind, value in spans.items()))
    return rows.withColumns({kind: F.filter(kind, _keeps(kind)) for kind in PATTERNS})


def _has_spans() -> Column:
    return reduce(lambda a, b: a | b, (F.size(kind) > 0 for kind in PATTERNS))


def _keeps(kind: str):
    return lambda span: _is_valid(kind, span["value"])


def _terms(text: Column) -> Column:
    """The different words of a text in lower case; a text without words has an empty one."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return F.array_distinct(F.split(F.lower(F.array_join(words, " ")), " "))


def _places(text: Column, terms: Column) -> Column:
    """Where the words stand in a text that are among `terms` in lower case."""
    words = F.filter(
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), lambda word: F.array_contains(terms, F.lower(word)))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = _spans(*_matches(F.when(F.size(words) > 0, text), pattern))
    return F.transform(found, lambda word: F.struct(word["start"].alias("start"), word["end"].alias("end")))


def revealing_terms(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows (text_id, terms): where words that reveal a value of a text start and end in it.

    `spans` has text_id, the spans of each kind and, where there are any, the text. A word
    counts wherever it stands in a text. Copies of a text count once.
    """
    values = F.array_distinct(F.transform(F.concat(*PATTERNS), lambda span: F.lower(span["value"])))
    held = stored(spans.select("text_id", "text", values.alias("values")).where(F.size("values") > 0).distinct(), "held")
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    # Every text counts for the empty term, which gives their number.
    everywhere = stored(
        texts.select(F.explode(F.array_union(_terms(F.col("text")), F.array(F.lit("")))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("with_term")).where((F.col("with_term") >= SUPPORT) | (F.col("term") == "")), "terms")
    counted = everywhere.where("term = ''").first()
    total = float(counted["with_term"] if counted else 1)

    holders = held.select("text_id", F.explode("values").alias("value"))
    holding = holders.groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value") >= SUPPORT)
    holders = stored(holders.join(holding, "value"), "holders")
    shared = holders.groupBy("text_id").agg(F.collect_list("value").alias("shared"))
    together = (
        held.join(shared, "text_id").select("shared", F.explode(_terms(F.col("text"))).alias("term")).where("term <> ''")
        .select("term", F.explode("shared").alias("value"))
        .groupBy("value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= SUPPORT))
    told = F.ln(F.col("both") * total / (F.col("with_term") * F.col("with_value")))
    known = F.ln(total / F.col("with_value"))
    revealing = (
        together.join(holding, "value").join(everywhere, "term")
        .where((known > 0) & (told >= DISCLOSURE * known)).groupBy("value").agg(F.collect_list("term").alias("terms")))
    told_by_text = holders.join(revealing, "value").groupBy("text_id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    return held.join(told_by_text, "text_id").select("text_id", _places(F.col("text"), F.col("terms")).alias("terms"))


def _with_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Add column `term`, the revealing words outside all other spans."""
    taken = F.concat(*(F.col(kind) for kind in PATTERNS))
    apart = F.filter("terms", lambda word: ~F.exists(
        taken, lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"])))
    return rows.join(terms, "text_id", "left").withColumn(
        "term", F.coalesce(apart, F.array().cast("array<struct<start:int,end:int>>"))).drop("terms")


def _listed(kinds) -> Column:
    return F.array_join(F.concat(*(F.transform(kind, _named(kind)) for kind in kinds)), ",")


def _named(kind: str):
    return lambda span: F.concat_ws(":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, n_term, base_spans and spans.

    Spans are written kind:start:end and joined by commas, by kind and then start; they count
    characters, and the end is exclusive. base_spans has the fixed patterns only. A NULL or empty text has
    none. Repeated rows are reported each; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    text = F.when(_has_spans(), F.col("text")).alias("text")
    spans = stored(with_spans(docs).select("row.doc_id", "text_id", text, *PATTERNS), "spans")
    rows = _with_terms(spans, revealing_terms(docs, spans))
    return rows.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*PATTERNS, "term")),
        _listed(PATTERNS).alias("base_spans"), _listed((*PATTERNS, "term")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every span in column text replaced by its kind, such as [EMAIL].

    Overlapping spans become one, named after the first. Texts without spans, NULL ones too, stay as they are.
    """
    rows = with_spans(docs)
    spans = rows.select("text_id", "text", *PATTERNS).where(_has_spans())
    terms = stored(revealing_terms(docs, spans), "terms")
    rows = _with_terms(rows, terms)
    cuts = F.array_sort(F.concat(*(
        F.transform(kind, _labelled(kind)) for kind in (*PATTERNS, "term"))))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["end"] + 1, span["start"] - state["end"])
        return F.when(span["start"] < state["end"], F.struct(
            F.greatest(state["end"], span["end"]).alias("end"), state["parts"].alias("parts"))
        ).otherwise(F.struct(span["end"].alias("end"), F.concat(state["parts"], F.array(gap, span["label"])).alias("parts")))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("cuts", start, cut, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(F.col("text"), state["end"] + 1, F.length("text"))))
    rows = rows.select("row", "text", cuts.alias("cuts"))
    return rows.select(*(
        F.when(F.size("cuts") > 0, masked).otherwise(F.col("row.text")).alias("text") if name == "text" else F.col("row")[name].alias(name)
        for name in docs.columns))


def _labelled(kind: str):
    return lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("label"))
