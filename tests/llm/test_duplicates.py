"""Near duplicates and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np

from tests.llm.conftest import by_id, invented
from zipscope.llm import near_duplicates, repeated_text
from zipscope.llm.suffix_arrays import common_prefixes, suffix_array
from zipscope.llm.words import words_of


def shingles(text):
    words = words_of(text)
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def brute_groups(rows):
    """Smallest id of each row's group, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    find = lambda k: k if group[k] == k else find(group[k])
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                group[find(a)] = find(b)
    members = {}
    for k, (i, _) in enumerate(rows):
        members.setdefault(find(k), []).append(i)
    return {i: min(m) for m in members.values() for i in m}


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(9)
    texts = [None, "", "...", "one", "one", "two words"]
    for _ in range(25):
        words = invented(rng, rng.choice((30, 120, 400))).split()
        for _ in range(rng.randint(1, 7)):
            changed = list(words)
            for _ in range(rng.randint(0, len(words) // 25)):
                changed[rng.randrange(len(words))] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == brute_groups(rows)
    exact = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), tolerance=0)
    assert {r["doc_id"]: r["class_id"] for r in exact.collect()} == brute_groups(rows)
    assert all(r["keeper"] == (r["doc_id"] == r["class_id"]) for r in found)


def test_every_link_of_a_large_group_counts(spark, monkeypatch):
    rng = random.Random(3)
    words = invented(rng, 300).split()
    texts = []
    for k in range(90):  # slightly edited copies of one text
        changed = list(words)
        for _ in range(rng.randint(1, 4)):
            changed[rng.randrange(len(words))] = f"new{k}"
        texts.append(" ".join(changed))
    texts += texts[:5] + [invented(rng, 100) for _ in range(5)]
    sets = [frozenset(shingles(t)) for t in texts]
    want = {k: sum(5 * len(a & b) >= 4 * len(a | b) for b in set(sets) - {a}) for k, a in enumerate(sets)}
    assert max(want.values()) > 80
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for rows in (1000, 30):  # one slice, and several that meet in blocks
        monkeypatch.setattr(near_duplicates, "_SLICE_ROWS", rows)
        found = near_duplicates.near_duplicates(docs).collect()
        assert {r["doc_id"]: r["n_links"] for r in found} == want
        assert {r["doc_id"]: r["class_id"] for r in found} == brute_groups(list(enumerate(texts)))


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    wordy = [r["text"] for r in kept.collect() if words_of(r["text"])]
    assert {frozenset(shingles(t)) for t in wordy} <= {frozenset(shingles(r["text"])) for r in docs.collect()}
    assert len({frozenset(shingles(t)) for t in wordy}) == len(wordy)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(150):
        n, k = rng.randint(0, 50), rng.choice((1, 2, 3, 8))
        t = np.array([rng.randint(1, k) for _ in range(n)] + [0], np.uint16)
        want = sorted(range(n + 1), key=lambda i: t[i:].tolist())
        sa = suffix_array(t)
        assert sa.tolist() == want
        before, length = common_prefixes(t, sa)
        for a, b in zip(want, want[1:]):
            shared = next((m for m, (x, y) in enumerate(zip(t[a:], t[b:])) if x != y), 0)
            assert (before[b], length[b]) == (a, shared)


def test_long_passages_of_two_byte_letters_that_continue_differently():
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("абвгдежзиклмно") for _ in range(n)).encode()
    for _ in range(6):
        pieces = []
        for _ in range(4):
            passage = letters(rng.randint(275, 365))
            pieces += [letters(rng.randint(0, 9)) + passage[2 * rng.randint(0, 40) :] + letters(rng.randint(1, 60)) for _ in range(6)]
        rng.shuffle(pieces)
        counts = Counter(p[k : k + 400] for p in pieces for k in range(len(p) - 399))
        for p, marks in zip(pieces, repeated_text.repeated_strings(pieces, 400)):
            assert marks.tolist() == [counts[p[k : k + 400]] > 1 for k in range(len(p) - 399)]


def without_repeats(texts, size):
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[k : k + size] for b in data for k in range(len(b) - size + 1))
    out = []
    for b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if counts[b[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((len(b), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_match_a_count_of_all_strings(docs):
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rows = docs.collect()
    want = [{"doc_id": r["doc_id"]} | dict(zip(columns, w)) for r, w in zip(rows, without_repeats([r["text"] for r in rows], 400))]
    assert sum(w["n_removed"] > 0 for w in want) > 20
    assert by_id(repeated_text.remove_repeats(docs).collect(), *columns) == by_id(want, *columns)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    columns = ["n_removed", "n_spans", "kept_sha256"]
    usual = by_id(repeated_text.remove_repeats(docs).collect(), *columns)
    monkeypatch.setattr(repeated_text, "_CROWD", 1200)
    assert by_id(repeated_text.remove_repeats(docs).collect(), *columns) == usual


def test_runs_of_one_symbol_take_few_stretches(spark):
    assert len(repeated_text.stretches(b" " * 400_000, 400)) == 1
    assert len(repeated_text.stretches(b"ab" * 200_000, 400)) == 1
    # Strings that repeat only within their own run, in another text's run, or hardly fit in.
    rng = random.Random(12)
    texts = [" " * 5000, "x" * 401, "y" * 400, "abc" * 300, "z" * 700 + invented(rng, 50), invented(rng, 90) + "z" * 450, "-=" * 199 + "-", "-=" * 201]
    rows = [(k, t) for k, t in enumerate(texts)]
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = [{"doc_id": k} | dict(zip(columns, w)) for k, w in enumerate(without_repeats(texts, 400))]
    assert by_id(repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect(), *columns) == by_id(want, *columns)
