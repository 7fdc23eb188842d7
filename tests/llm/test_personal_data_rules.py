"""The fixed patterns of personal data against plain regular expressions, and secrets behind a name.
All addresses, numbers and passwords are made up for the tests."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from tapline.llm import personal_data, sentencepiece_codec
from tapline.llm.token_counts import read_model

PIECES = ["a", "Z9", "@", ".", "..", "-", " ", " ", "+", "+4", "(", ")", "0", "00", "12", "255", "256", "1.2.3.4", "x@y.de", "4111 1111 1111 1111", "\n", "é"]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits):
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in values) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in patterns.items() for m in re.finditer(pattern, text) if valid(m)]


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 30)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_long_runs_of_digits_do_no_harm():
    text = "0" * 5000 + "1.1.1.1 " + "9" * 5000 + ".1.1.1"
    assert personal_data.base_spans(text) == [("ip", 0, 5007)]


def test_values_behind_a_name_are_secrets(spark):
    prose = [f"the river {i} runs past room{i} and the old mill" for i in range(200)]
    secrets = ["password: correcthorse", "password: hunter2", "pwd = blue", "the secret: x1"] * 5
    texts = spark.createDataFrame([(t,) for t in prose + secrets], "text string")
    forms = personal_data.learn_secrets(texts)
    found = lambda t: [t[a:b] for kind, a, b in personal_data.find_spans(t, forms) if kind == "secret"]
    assert [found(t) for t in secrets[:4]] == [["correcthorse"], ["hunter2"], ["blue"], ["x1"]]
    assert not any(found(t) for t in prose)


def test_stages_keep_columns_with_any_name(spark):
    """Redaction and encoding are stages of the pipeline; each keeps clashing and odd names."""
    rows = [(1, "mail me at x@y.de", "a"), (1, "mail me at x@y.de", "a"), (2, None, None), (None, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string")
    clean = corpus_pipeline.redact(spark, docs, "")
    assert clean.columns == docs.columns
    assert sorted(map(str, (r.text for r in clean.collect()))) == ["", "None", "mail me at [EMAIL]", "mail me at [EMAIL]"]
    assert corpus_pipeline.encode(spark, clean, "").count() == 4
    kept = sentencepiece_codec.encode_texts(docs, read_model(), columns=("doc_id", "a.b"))
    assert kept.columns[:2] == ["doc_id", "a.b"] and all(r.round_trip for r in kept.collect())
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").columns == docs.columns
