"""Gap filling, source mixing and vector codes against direct computations."""

import hashlib
import json
import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import by_id
from zipscope.llm import fill_in_middle, source_mixing, vector_codes
from zipscope.llm.tables import stored


def rearranged(key, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = [int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    row = {"doc_id": key, "n_units": len(units), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if text and not re.search("<[PSM]>", text) and h[2] % 100 < 50:
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        spm = h[3] % 100 < 80
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
        row |= {"form": "spm" if spm else "psm", "prefix_chars": len(prefix), "middle_chars": len(middle), "output": output}
    return row | {"output_sha256": hashlib.sha256(row["output"].encode()).hexdigest()}


def test_arranged_texts_match_their_definition_and_can_be_restored(docs):
    # Marks within texts are made up for the test; such texts must stay plain.
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit(" a <M> b"))).otherwise(F.col("text")))
    arranged = fill_in_middle.fill_in_middle(marked)
    columns = ["n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    want = [rearranged(r["doc_id"], r["text"]) for r in marked.collect()]
    assert {r["form"] for r in want} == {"plain", "spm", "psm"}
    assert by_id(arranged.collect(), *columns) == by_id(want, *columns)
    restored = fill_in_middle.restore_texts(arranged).withColumnRenamed("output", "restored")
    assert by_id(restored.collect(), "restored") == by_id([{"doc_id": r["doc_id"], "restored": r["text"] or ""} for r in marked.collect()], "restored")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_pieces_are_never_copied_and_return_to_their_places():
    text = b"one two three"
    table = fill_in_middle.PieceTable.of(text, b"|", b"#").cut(0, 3, 7)
    order = (3, 1, 4, 0, 2)
    moved = table.arranged(order)
    assert moved.content() == b"| two#one three" and moved.buffers is table.buffers
    assert moved.restored(order) == table and moved.sha256() == hashlib.sha256(b"| two#one three").hexdigest()


def test_marks_that_could_hide_a_cut_are_refused(docs):
    for marks in (("<P>", "<S>", "<S>"), ("aa", "b", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, marks=marks)


def mixed(docs, sources, weight, seed=42, most_copies=3):
    sized = source_mixing.sized_documents(docs, sources, seed)
    patterns = source_mixing.pattern_sizes(sized)
    sizes = source_mixing.source_sizes(patterns)
    targets = source_mixing.source_targets(sizes, {s: weight(k) for k, s in enumerate(sizes)}, sum(w for w, _ in patterns.values()), most_copies)
    return source_mixing.mix_sources(sized, patterns, targets, most_copies).collect(), targets, sizes


def test_each_source_gives_its_target(spark):
    rng = random.Random(2)
    sources = [None, "a", "b", "c", "é", ""]
    rows = [(k, "wörd, " * int(rng.paretovariate(1.2) * 5), rng.choices(sources, (1, 2, 30, 4, 5, 1))[0]) for k in range(9000)]
    docs = spark.createDataFrame([*rows, (None, None, "b"), (None, "x y", "c"), (None, "x y", "c")], "doc_id long, text string, source string")
    out, targets, sizes = mixed(docs, F.array("source"), lambda k: (5, 2, 1)[k % 3])
    assert list(sizes) == ["", "a", "b", "c", "é", None] and len(out) == len(rows) + 3
    taken = defaultdict(int)
    for r in out:
        assert r["taken"] in [k * r["size"] for k in range(4)]
        taken[json.loads(r["pattern"])[0]] += r["taken"]
    for s, target in targets.items():
        assert target <= 3 * sizes[s] and abs(taken[s] - target) <= max(2, target * 0.01)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    again, _, _ = mixed(docs.repartition(7), F.array("source"), lambda k: (5, 2, 1)[k % 3])
    other, _, _ = mixed(docs, F.array("source"), lambda k: (5, 2, 1)[k % 3], seed=7)
    assert sorted(map(repr, out)) == sorted(map(repr, again)) != sorted(map(repr, other))
    assert mixed(docs.limit(0), F.array("source"), lambda k: 1)[0] == []


def test_a_document_too_long_for_its_source_is_made_up_for(spark):
    rows = [(0, "w " * 1000, "a"), *((k, "w " * k, "a") for k in range(1, 31)), (99, "w " * 700, "b")]
    out, targets, _ = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.array("source"), lambda k: (1, 2)[k])
    taken = {r["id"]: r["taken"] for r in out}
    assert abs(sum(n for k, n in taken.items() if k < 99) - targets["a"]) <= 1 and not taken[0]


def test_overlapping_sources_share_documents(spark):
    # Source b has nothing of its own; a can do without the shared documents.
    rows = [(k, "w " * 10, ["a"] if k < 100 else ["b", "a"] if k < 150 else []) for k in range(160)]
    sized = source_mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), F.col("sources"))
    out = source_mixing.mix_sources(sized, source_mixing.pattern_sizes(sized), {"a": 1000.0, "b": 500.0}).collect()
    assert all(r["taken"] == (r["size"] if r["pattern"] != "[]" else 0) for r in out)


def test_flow_repeats_as_little_as_any_other():
    """Against all ways to give words in steps of one, with a cost that grows by copy."""
    rng = random.Random(4)
    for _ in range(40):
        words = {p: rng.randint(0, 3) for p in ('["a"]', '["a", "b"]', '["b"]')}
        quotas = {"a": rng.randint(0, 8), "b": rng.randint(0, 8)}
        got = source_mixing.route(words, quotas, 3)
        cost = lambda given: sum(max(0, n - k * words[p]) for p, n in given.items() for k in range(3))

        def fits(given):
            only_a, both, only_b = given.values()
            return any(only_a + k <= quotas["a"] and only_b + both - k <= quotas["b"] for k in range(both + 1))

        ways = [dict(zip(words, n)) for n in product(*(range(3 * w + 1) for w in words.values()))]
        ways = [w for w in ways if fits(w)]
        most = max(sum(w.values()) for w in ways)
        assert fits(got) and sum(got.values()) == most
        assert cost(got) == min(cost(w) for w in ways if sum(w.values()) == most)


def compressed(rows, parts=8, entries=16, rounds=6):
    """Ids, codes and errors, and the codebooks, by comparing each part with every entry."""
    kept = sorted((key, np.floor(np.array(v, np.float64) * 4096).astype(int).reshape(parts, -1)) for key, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    books = np.array([v for _, v in kept[:entries]]).swapaxes(0, 1)
    points = np.array([v for _, v in kept])

    def nearest():
        far = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        return far.argmin(-1), far.min(-1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p, k in product(range(parts), range(books.shape[1])):
            if (codes[:, p] == k).any():
                books[p, k] = points[codes[:, p] == k, p].sum(0) // (codes[:, p] == k).sum()
    codes, far = nearest()
    return {key: ("".join(f"{c:02x}" for c in code), int(f.sum())) for (key, _), code, f in zip(kept, codes, far)}, books


@pytest.mark.parametrize("n", [0, 5, 900])
def test_vector_codes_match_full_comparison(spark, n):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(0, 0.1, (n, 24)), 2 if n == 900 else 6).tolist()  # rounded vectors have ties
    rows = [(k, v, k % 3 or None) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] * 24, 1), (-3, [float("nan")] + [0.0] * 23, 1), (-4, [float("inf")] * 24, 2)]
    frame = spark.createDataFrame(rows + odd * (n > 0), "vec_id long, embedding array<float>, label int").repartition(3)
    whole = vector_codes.whole_vectors(frame)
    books = vector_codes.fit_codebooks(whole)
    out = vector_codes.with_group_error(stored(vector_codes.encode_vectors(whole, books), "codes")).collect()
    if not n:
        assert out == []
        return
    want, want_books = compressed([(k, np.array(v, np.float32).tolist()) for k, v, _ in rows])
    assert (books == want_books).all()
    assert {r["id"]: (r["code"], r["error"]) for r in out} == want
    sums = defaultdict(int)
    for k, _, label in rows:
        sums[label] += want[k][1]
    assert all(r["group_error"] == sums[r["label"]] for r in out)


def test_masks_keep_every_entry_within_the_radius():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-50, 50, (150, 3)), rng.integers(-60, 60, (400, 3))
    book = vector_codes.SlicedCodebook(entries)
    masks = book.candidates(points, np.full(400, 9))
    flags = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, :150].astype(bool)
    assert (flags == (abs(points[:, None] - entries[None]) <= 9).all(-1)).all()
    far = ((points[:, None] - entries[None]) ** 2).sum(-1)
    index, distance = book.nearest(points)
    assert (index == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_vectors_of_odd_lengths(spark):
    rows = [(1, [0.5] * 3, 1), (2, [0.25] * 3, 1), (3, [0.5] * 9, 1), (4, [3e38] * 3, None)]
    whole = vector_codes.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    codes = vector_codes.encode_vectors(whole, vector_codes.fit_codebooks(whole, entries=2)).collect()
    assert sorted(r["id"] for r in codes) == [1, 2, 4] and all(len(r["code"]) == 16 for r in codes)
