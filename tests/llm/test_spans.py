"""Secrets, personal data and benchmark passages against plain scans of each text."""

import hashlib
import random
import re
import time

import pytest

from tests.llm.conftest import by_id, invented
from zipscope.llm import decontamination, personal_data, secret_scan


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)).encode()).hexdigest()


def scanned(text, kinds):
    """Spans by kind: leftmost matches that do not overlap, without those that fail."""
    return [(m.start(), n, kind, m.end()) for n, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text or "") if good(m)]


SECRETS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(m[0])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m[0]) <= 15),
]


def check_spans(found, docs, kinds):
    want = []
    for row in docs.collect():
        spans = scanned(row["text"], kinds)
        want.append({"doc_id": row["doc_id"], "base_sha256": digest(spans)} | {f"n_{k}": sum(s[2] == k for s in spans) for k, _, _ in kinds})
    columns = ["base_sha256", *[f"n_{k}" for k, _, _ in kinds]]
    assert by_id(found, *columns) == by_id(want, *columns)
    assert sum(sum(w[c] for c in columns[1:]) for w in want) > 50


def test_secrets_match_a_plain_scan(docs):
    check_spans(secret_scan.scan_secrets(docs).collect(), docs, SECRETS)


def test_weak_secrets_need_a_complement_in_scope(spark):
    # Made-up credentials.
    opaque = "Zx9" + "aB3dE5fG7h" * 4
    rows = [(1, f"key {opaque} only"), (2, f"AKIA{'7Q' * 9} then {opaque}"), (3, f"AKIA{'7Q' * 9} {'word ' * 100} {opaque}"), (4, "see https://a.example/x"), (5, "login=anna password=hunter22 at https://a.example/x")]
    spans = {r["doc_id"]: re.findall("[a-z]+", r["spans"]) for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert spans == {1: [], 2: ["access", "opaque"], 3: ["access"], 4: [], 5: ["login", "assign", "endpoint"]}


def test_long_secrets_complete_what_follows(spark):
    # Made-up credentials.
    long = "token=" + "eyJ0.x" * 140
    rows = [(1, f"{long}\nlogin: bob"), (2, f"{long} {'word ' * 39}login: bob"), (3, f"{long} {'word ' * 41}login: bob"), (4, f"login: bob {'word ' * 30}{long}"), (5, f"https://a.example/{'x/' * 300}?login=bobby&{long}{'/x' * 300}")]
    spans = {r["doc_id"]: re.findall("([a-z]+):", r["spans"]) for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert spans == {1: ["assign", "login"], 2: ["assign", "login"], 3: ["assign"], 4: ["login", "assign"], 5: ["endpoint", "login", "assign"]}


def test_personal_data_matches_a_plain_scan(docs):
    model = personal_data.fit_personal_data(docs)
    check_spans(personal_data.find_personal_data(docs, model).collect(), docs, PERSONAL)


def test_patterns_match_a_plain_scan_of_dense_symbols():
    # Made-up strings of the characters that addresses and numbers are built from.
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices("a_.@-1 ", (3, 1, 3, 3, 1, 3, 1), k=rng.randint(1, 40)))
        want = sorted((a, n, b) for a, n, _, b in scanned(text, PERSONAL))
        assert personal_data.pattern_spans(text) == want, text


@pytest.mark.parametrize("text", ["1.2.3." + "0" * 5000 + "1", "7" * 200_000, "漢" * 200_000 + "1", "a" * 200_000 + "@", "a@" * 100_000, "+1(" * 60_000], ids=["zeros", "digits", "unspaced", "no domain", "at signs", "brackets"])
def test_long_tokens_take_linear_time(text):
    # Made-up texts without white space.
    model = personal_data.fit_field(["mail a1@b.example.com or 10.20.30.40 about 7"])
    began = time.perf_counter()
    base, _ = personal_data.find_spans(text, model)
    assert time.perf_counter() - began < 1
    assert [(a, b) for a, _, b in base] == ([(0, len(text))] if text[:2] == "1." else [])


def test_groups_of_one_number_form_one_span():
    # Made-up numbers.
    model = personal_data.fit_field([f"call +1 (555) 01{k}-9{k}99 or mail a{k}@b{k}.example.com about {k}" for k in range(10, 60)])
    text = "call +1 (555) 017-4321 now. " + "words " * 30 + "as said, (555) 017-4321 is best"
    _, more = personal_data.find_spans(text, model)
    assert [text[a:b] for a, _, b in more] == ["(555) 017-4321"]


def test_repeated_parts_of_personal_data_are_found():
    # Made-up numbers and addresses.
    sample = [f"call +1 (555) 01{k}-9{k}99 or mail a{k}@b{k}.example.com about {k} and {2000 + k}" for k in range(10, 60)]
    model = personal_data.fit_field(sample)
    text = "call +1 (555) 017-4321 now. " + "words " * 30 + "as said, 017-4321 is best in 1999"
    base, more = personal_data.find_spans(text, model)
    assert [text[a:b] for a, _, b in base] == ["+1 (555) 017-4321"]
    assert [text[a:b] for a, _, b in more] == ["017-4321"]
    assert personal_data.redact(text, base + more).count("<phone>") == 2


def test_distance_from_the_known_mention_does_not_matter():
    # Made-up numbers; some that look like the repeats are part numbers.
    sample = [f"call +1 (555) 01{k}-9{k}99 about it. " + f"{'words ' * 9}part {k + 100}-{4000 + k}" * (k % 5 == 0) for k in range(10, 60)]
    model = personal_data.fit_field(sample)
    for known, n in (("017-4321", 40), ("017-9999", 0)):
        text = f"call +1 (555) {known} now. " + ("words " * 30 + "as said, 017-4321 is best. ") * 40
        _, more = personal_data.find_spans(text, model)
        assert [text[a:b] for a, _, b in more] == ["017-4321"] * n


def test_the_fit_learns_from_every_text(spark):
    # Made-up numbers and addresses; addresses stand only behind many texts of another source, and in a long text.
    texts = [f"call +1 (555) 01{k % 90 + 10}-{k + 1000} about {k}" for k in range(1200)]
    texts += [f"mail a{k}@b{k}.example.com about {k}" for k in range(50)] + ["words " * 4000 + "at 10.20.30.40"]
    model = personal_data.fit_personal_data(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    whole = personal_data.fit_field(texts)
    assert abs(model.shape - whole.shape).max() < 1e-6 and abs(model.pairs - whole.pairs).max() < 1e-9


def test_texts_without_well_formed_data_are_searched_too():
    # Made-up addresses.
    model = personal_data.fit_field([f"mail a{k}@b{k}.example.com or c{k}@d.example about {k} and {2000 + k}" for k in range(10, 60)])
    text = "write to user@localhost today"
    for more in ("", " " + "words " * 30 + "from 10.20.30.40"):
        _, found = personal_data.find_spans(text + more, model)
        assert [(text[a:b], personal_data.KINDS[k]) for a, k, b in found] == [("user@localhost", "email")]


def test_redaction_keeps_rows_and_columns(docs):
    model = personal_data.fit_personal_data(docs)
    clean = personal_data.redact_documents(docs, model)
    assert clean.schema == docs.schema and clean.count() == docs.count()
    assert not any("joe.b@mail" in (r["text"] or "") for r in clean.collect())


def overlap(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, owners = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        runs = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else ()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in runs:
                hit.update(range(k, k + size))
                owners.add(str(name))
    names = hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest()
    return {"n_words": len(words), "n_hit": len(hit), "n_items": len(owners), "items_sha256": names, "contaminated": bool(hit) and 20 * len(hit) >= len(words)}


def test_benchmark_overlap_matches_a_plain_search(spark, docs, texts):
    import random

    rng = random.Random(2)
    passages = [" ".join((t or "").split()[5 : 5 + n]).upper() for t, n in zip(texts[12:90], [3, 12, 13, 14, 40] * 20)]
    items = [*enumerate(passages), (3, passages[3]), (50, invented(rng, 40)), (900, None), (901, ""), (902, "ta"), (903, "ta ra ta ra")]
    want = [{"doc_id": r["doc_id"]} | overlap(r["text"], items) for r in docs.collect()]
    table = spark.createDataFrame(items, "item_id long, text string")
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    for block_words in (500_000, 500):
        found = decontamination.benchmark_overlap(docs, table, block_words=block_words)
        assert by_id(found.collect(), *columns) == by_id(want, *columns)
    none = decontamination.benchmark_overlap(docs, table.limit(0)).collect()
    assert len(none) == len(want) and not any(r["contaminated"] for r in none)
