"""Token alignment, lexical search and the parity-sketch join against plain Python, on small rows
made up for the tests, among them nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tapline.llm import lexical_search, near_duplicates, parity_join, token_alignment
from tapline.llm.token_counts import read_model

WORDS = ["river", "Stone", "the", "of", "light", "Ärger", "hill's", "a", "open", "seven", "x2"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_text(rng: random.Random, size: int, spread: int = 30) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(spread)) for _ in range(size))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.choice([3, 20, 60, 200, 500])) for _ in range(40)]
    texts += [edited(rng, t, 1 + len(t) // 400) for t in texts for _ in range(3)]
    texts += [None, "", " \n\t", "one", "one", "two  spaces ", " lead", "tab\there", "日本語のテキスト", "▁ mark", "a<s> <|endoftext|> b", "y" * 3000]
    found = [(i, t, "odd") for i, t in enumerate(texts)]
    return found + [(3, texts[3], "again"), (3, texts[3], "again"), (None, texts[3], None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra column has a name that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, `text.id` string")


def by_id(values):
    return sorted(values, key=lambda r: (r[0] is None, *map(str, r)))


def aligned_plainly(tokenizers, text):
    """n_a, n_b, links with their number and the written groups; None without tokens."""
    if not text:
        return None
    a = tokenizers.a.encode(" " + text, add_special_tokens=False).ids
    b = tokenizers.b.encode(text)
    sides = [[table[i] for i in ids] for table, ids in ((tokenizers.a_bytes, a), (tokenizers.b_bytes, b))]
    if not b"".join(sides[0]) == (" " + text).encode() == b"".join(sides[1]):
        return None
    ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in sides]
    groups, done = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, end) if done < e <= cut] for ids, end in zip((a, b), ends)])
        done = cut
    links = Counter((x, y) for g, h in groups for x in g for y in h)
    written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
    return len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()


def test_alignment_equals_plain_alignment(docs, rows):
    files = token_alignment.read_tokenizer(), read_model()
    tokenizers = token_alignment.TwoTokenizers(*files)
    short = [(i, t if t is None or len(t) < 2000 else t[:1500]) for i, t, _ in rows]
    docs = docs.sparkSession.createDataFrame(short, "doc_id long, text string")
    found = [(i, aligned_plainly(tokenizers, t)) for i, t in short]
    holding = Counter(link for _, f in found if f for link in f[3])
    highest = {}
    for (a, _), n in holding.items():
        highest[a] = max(n, highest.get(a, 0))
    want = []
    for i, f in found:
        if f is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        best = sum(n for link, n in f[3].items() if holding[link] == highest[link[0]])
        want.append((i, *f[:3], sum(f[3].values()), best, sum(n * holding[link] for link, n in f[3].items()), f[4]))
    assert by_id(map(tuple, token_alignment.align_documents(docs, *files).collect())) == by_id(want)
    assert token_alignment.align_documents(docs.filter("false"), *files).count() == 0


def test_rare_links_are_counted_like_frequent_ones(docs, monkeypatch):
    files = token_alignment.read_tokenizer(), read_model()
    want = by_id(map(tuple, token_alignment.align_documents(docs, *files).collect()))
    frequent = token_alignment.frequent_links
    monkeypatch.setattr(token_alignment, "frequent_links", lambda counts: frequent(counts, most=20))
    assert by_id(map(tuple, token_alignment.align_documents(docs, *files).collect())) == want


def ranked_plainly(docs, items, top):
    terms = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    counted = [(i, terms(t)) for i, t, *_ in docs]
    texts, total = sum(1 for _, t in counted if t), sum(len(t) for _, t in counted)
    holding = Counter(w for _, t in counted for w in set(t))
    want = []
    for item, text in set(items):
        scores = []
        for i, found in counted:
            times, score = Counter(found), 0
            for w in terms(text):
                if times[w]:
                    weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[w] + 1)))
                    score += weight * (10**9 * times[w] // (1000 * times[w] + 12 * (75 + 25 * len(found) * texts // total)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        want += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return want


@pytest.mark.parametrize("top, read, part", [(20, 64, 1 << 14), (3, 1, 50), (500, 2, 7)])
def test_search_equals_scoring_everything(docs, rows, monkeypatch, top, read, part):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 40)
    items = [(1, rows[0][1]), (1, rows[0][1]), (2, "RIVER3 the4 of5, of5"), (3, None), (4, "-"), (5, "nowhere"), (None, rows[7][1])]
    monkeypatch.setattr(lexical_search, "FIRST_READ", read)
    monkeypatch.setattr(lexical_search, "PART_ROWS", part)
    table = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    got = lexical_search.best_texts(docs, table, top).collect()
    assert by_id(map(tuple, got)) == by_id(ranked_plainly(rows, items, top))
    assert lexical_search.best_texts(docs.filter("false"), table).count() == 0
    assert lexical_search.best_texts(docs, table.filter("false")).count() == 0


def components_plainly(rows, width):
    sets = []
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        k = min(width, len(words))
        sets.append({tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))
    for x in range(len(rows)):
        for y in range(x):
            shared = len(sets[x] & sets[y])
            if shared and 100 * shared >= 80 * len(sets[x] | sets[y]) and group[x] != group[y]:
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] is None, rows[i][0]) for i in range(len(rows)) if group[i] == g)[1] for g in set(group)}
    return [(row[0], len(sets[i]), smallest[group[i]]) for i, row in enumerate(rows)]


def test_parity_join_equals_all_pairs(docs, rows):
    got = parity_join.similar_text_groups(docs).collect()
    assert by_id(map(tuple, got)) == by_id(components_plainly(rows, 5))
    assert parity_join.similar_text_groups(docs.filter("false")).count() == 0


def test_two_groups_of_half_similar_copies(spark):
    """Members of either group are linked with each other, those of different groups share half."""
    rng = random.Random(9)
    first = made_up_text(rng, 300, 10**6)
    second = " ".join(first.split(" ")[:200]) + " " + made_up_text(rng, 100, 10**6)
    rows = [(i, edited(rng, (first, second)[i % 2], rng.randrange(6))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = by_id(components_plainly(rows, 5))
    assert by_id(map(tuple, parity_join.similar_text_groups(docs).collect())) == want
    near = near_duplicates.near_duplicate_groups(docs, width=5).select("doc_id", "n_shingles", "component_id")
    assert by_id(map(tuple, near.collect())) == want


def test_distance_of_parity_sketches_never_exceeds_the_difference():
    rng = random.Random(2)
    for size in (5, 90, 100, 700, 5000):
        text = made_up_text(rng, size, 10**6)
        for edits in (1, size // 60, size // 10):
            x, y = (near_duplicates.shingle_set(t, 5) for t in (text, edited(rng, text, edits)))
            shared = len(set(x.tolist()) & set(y.tolist()))
            similar = 100 * shared >= 80 * (len(x) + len(y) - shared)
            bits = parity_join.parity_bits(x), parity_join.parity_bits(y)
            assert parity_join.may_be_similar(*bits) or not similar
            if similar:
                assert set(parity_join.part_keys(x).tolist()) & set(parity_join.part_keys(y).tolist())
