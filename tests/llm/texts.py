"""Odd documents, all made up for the tests: no real person, card or address is in them."""

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Écrire à jean.d'arc+x@mail.example.org, ou a@b, a@b.c.", "x@@y.zz x@y.z@k.de a.b@c-d.e.",
    "server 10.0.0.1 or 999.1.1.1 or 1.2.3.4.5 or 192.168.1.255.", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "pan 4111111111111111, 41111111111111111111111, 5500 0000 0000 0004", "call +1 (706) 555-3138 or +44 20 7946 0958. +1 2",
    "😀 mail 😀@x.yz ü@example.com user@example.com\t+49-30-1234567", "a b\tc\x0bd\x0ce\rf g\nh i j",
    "same line\nsame line\n same line\nsame line\n", "#*$%&|<> # $", "<|endoftext|> and 'll   spaces\n\n end ",
    " ".join(["the same eight words come back over again"] * 3), "long " * 5000, "word" * 3000,
]


def odd_documents(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], f"s{i % 2}", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], (None, "no id here", "en", None, None), (5, "another text for an id that is there", "en", "s1", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
