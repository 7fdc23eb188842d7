"""Personal data in texts, from patterns and a classifier trained without labels.

Emails, IP addresses, card and phone numbers follow fixed patterns and always count. Further
secrets (passwords, access keys) have no single pattern: for every other token with a digit, and for
whatever follows a name such as "password:", several weak labelers vote on whether it is one. Expectation-maximisation over the counts of
all vote patterns in the corpus estimates how reliable each labeler is, and the resulting
probabilities train a classifier on the token's form, which makes the final decision.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.staging import plain_names

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits, as it would have begun earlier.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)(?=\S{8})[^\s0-9]*[0-9]\S*")

VALUE = re.compile(r"\S+")
# A value behind the name of a secret, whatever it looks like.
SEPARATOR = re.compile(r"\s?[:=]\s?(?=\S)")
NAMES = ("password", "passwort", "passwd", "pwd", "contraseña", "mot de passe", "secret", "token", "api_key", "apikey", "access_key")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from each @ outwards, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield "email", start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def at_most_255(digits: str) -> bool:
    """Whether a number is at most 255, with any number of leading zeros."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def base_spans(text: str) -> list[Span]:
    """Emails, IPs, cards and phones, by kind and then start; failing matches are dropped."""
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(at_most_255(p) for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


# Names of settings that hold secrets, and first letters that providers give to their keys.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_", "AIza")
CONTEXT = ("password", "passwort", "contraseña", "passe", "key", "token", "login", "secret", "credential")


def votes(token: str, before: str, named: bool) -> tuple[int, ...]:
    """What the labelers say of a token: 1 for a secret, 0 against it, 2 for no opinion. `named` tells
    that it stands behind the name of a secret."""
    body = re.split("[=:]", token)[-1]
    digits, upper = sum(c.isdigit() for c in body), sum(c.isupper() for c in body)
    letters = sum(c.isalpha() for c in body)
    pattern = 1 if named or re.fullmatch(r"\w+[=:]\S{6,}", token) or re.fullmatch(r"[A-Z0-9]{16,}", token) and upper else 0
    gazetteer = 1 if named or token.startswith(KEY_PREFIXES) or token.lower().startswith(SECRET_NAMES) else 2
    context = 1 if any(w in before.lower() for w in CONTEXT) else 2
    mixture = 1 if digits >= 3 and letters >= 3 and len(body) >= 12 and body.isalnum() else 0
    number = 0 if not letters else 2
    return pattern, gazetteer, context, mixture, number


def form(token: str, named: bool) -> tuple[int, ...]:
    """Coarse features of a token's form, which the final classifier sees."""
    body = re.split("[=:]", token)[-1]
    share = sum(c.isdigit() for c in body) / max(1, len(body))
    kinds = [c.isdigit() for c in body]
    return (
        min(4, len(body) // 6), int(4 * share), int(body.isalnum()), int("=" in token or ":" in token),
        min(3, sum(a != b for a, b in zip(kinds, kinds[1:])) // 2), int(body.isupper()), int(named),
    )


def open_tokens(text: str, taken: list[Span]) -> Iterator[tuple[int, int, bool]]:
    """Start and end of the tokens that may be secrets and touch no span found so far, and whether the
    name of a secret stands before them: tokens with a digit, and all that have such a name."""
    tokens = {m.start(): (m.end(), False) for m in TOKEN.finditer(text)}
    for separator in SEPARATOR.finditer(text):
        start = separator.end()
        if not text[max(0, separator.start() - 12) : separator.start()].lower().endswith(NAMES):
            continue
        if not any(s < start < tokens[s][0] for s in (text.rfind(" ", 0, start) + 1,) if s in tokens):
            tokens[start] = VALUE.match(text, start).end(), True
    ranges = sorted((a, b) for _, a, b in taken)
    i = free = 0
    for start, (end, named) in sorted(tokens.items()):
        while i < len(ranges) and ranges[i][1] <= start:
            i += 1
        if start >= free and (i == len(ranges) or ranges[i][0] >= end):
            yield start, end, named
            free = end


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For each vote pattern the probability of a secret, by expectation-maximisation over the
    labelers' reliabilities. It starts from the majority of the opinions."""
    says = np.stack([patterns == v for v in range(3)], 2).astype(float)
    p = np.clip((says[:, :, 1].sum(1) + 0.1) / (says[:, :, :2].sum((1, 2)) + 0.2), 0.02, 0.98)
    for _ in range(rounds):
        fit = []
        for q in (1 - p, p):
            weight = q * counts
            table = np.einsum("n,nlv->lv", weight, says) + 1
            fit.append(np.log(weight.sum() + 1) + np.einsum("nlv,lv->n", says, np.log(table / table.sum(1, keepdims=True))))
        p = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -50, 50)))
    return p


def learn_secrets(texts: DataFrame) -> set[tuple[int, ...]]:
    """The token forms that the trained classifier takes for secrets. All rows of the one text
    column count; what reaches the driver is one row per combination of votes and form, of
    which there are a few thousand at most."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, int] = {}
            for text in batch.column(0):
                text = text.as_py() or ""
                for start, end, named in open_tokens(text, base_spans(text)):
                    key = votes(text[start:end], text[max(0, start - 20) : start], named), form(text[start:end], named)
                    seen[key] = seen.get(key, 0) + 1
            schema = pa.schema([("votes", pa.list_(pa.int32())), ("form", pa.list_(pa.int32())), ("n", pa.int64())])
            yield pa.RecordBatch.from_pylist([{"votes": v, "form": f, "n": n} for (v, f), n in seen.items()], schema=schema)

    observed = texts.mapInArrow(observe, "votes array<int>, form array<int>, n long")
    rows = observed.groupBy("votes", "form").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return set()
    counts = np.array([r["n"] for r in rows], float)
    secret = estimate(np.array([r["votes"] for r in rows]), counts)
    return classify([tuple(r["form"]) for r in rows], counts, secret)


def classify(forms: list[tuple[int, ...]], counts: np.ndarray, secret: np.ndarray) -> set[tuple[int, ...]]:
    """Fit a logistic regression on one-hot features, weighted by the estimated probabilities,
    and return the forms with a probability of a half or more."""
    values = np.array(forms)
    x = np.concatenate([np.ones((len(values), 1)), *[(values[:, [i]] == np.arange(5)).astype(float) for i in range(values.shape[1])]], 1)
    w = np.zeros(x.shape[1])
    scale = counts / counts.sum() * len(counts)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (scale * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (scale * (secret - p)) - 0.01 * w)
    return {f for f, z in zip(forms, x @ w) if z >= 0}


def find_spans(text: str, secret_forms: set[tuple[int, ...]]) -> list[Span]:
    """All spans of a text, by kind and then start, in code points with the end exclusive."""
    base = base_spans(text)
    return base + [("secret", a, b) for a, b, named in open_tokens(text, base) if form(text[a:b], named) in secret_forms]


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap are
    replaced together, under the kind that begins first."""
    parts, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def personal_data(docs: DataFrame, secret_forms: set[tuple[int, ...]], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its key as doc_id, the number of emails, IPs, cards and phones, a hash
    of these spans, and all spans as kind:start:end. A null text counts as empty."""
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                spans = find_spans(value.as_py() or "", secret_forms)
                join = lambda chosen: ",".join(f"{k}:{a}:{b}" for k, a, b in chosen)
                base = [s for s in spans if s[0] != "secret"]
                kinds = [k for k, _, _ in base]
                rows.append([*(kinds.count(k) for k in KINDS[:4]), hashlib.sha256(join(base).encode()).hexdigest(), join(spans)])
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return source.mapInArrow(find, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {schema}")


def redact_texts(docs: DataFrame, secret_forms: set[tuple[int, ...]], text: str = "text") -> DataFrame:
    """`docs` with the personal data in its texts replaced. Null texts stay null."""
    at = docs.columns.index(text)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [None if t is None else redact(t, find_spans(t, secret_forms)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), pa.array(clean, pa.string()))

    plain = docs.toDF(*plain_names(docs.columns))
    return plain.mapInArrow(replace, plain.schema).toDF(*docs.columns)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, for redaction and for audits by source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return personal_data(docs, learn_secrets(docs.select("text")))
