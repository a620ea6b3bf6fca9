"""Token files, packing and quality rules against direct computations."""

import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import by_id
from zipscope.llm import packing, quality_rules, token_files, tokens
from zipscope.llm.tables import new_folder


@cache
def loaded(content):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def encoded(content, text, end_id):
    return [*loaded(content).encode(text or "", add_special_tokens=False).ids, end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, docs, tokenizer):
    content = tokenizer("byte_bpe_50k.json")
    rows = token_files.encode_corpus(spark, docs, new_folder(spark, "tokens"), content, 2).collect()
    want = [{"doc_id": r["doc_id"], "n_tokens": len(ids := encoded(content, r["text"], 2)), "ids_crc32": crc(ids)} for r in docs.collect()]
    assert by_id(rows, "n_tokens", "ids_crc32") == by_id(want, "n_tokens", "ids_crc32")
    ordered = sorted(rows, key=lambda r: r["start"])
    assert [r["start"] for r in ordered] == [0, *np.cumsum([r["n_tokens"] for r in ordered])[:-1].tolist()]
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in ordered]
    assert ids == sorted(ids)


def test_ids_take_as_many_bytes_as_they_need(spark, docs, tokenizer):
    content = tokenizer("byte_bpe_50k.json")
    for end_id, width in ((2, 2), (70_000, 4)):
        parts = token_files.write_token_files(docs, new_folder(spark, "tokens"), content, end_id)
        assert {r["id_bytes"] for r in parts.collect()} == {width}
        rows = token_files.read_token_files(parts, with_ids=True).collect()
        assert by_id(rows, "ids") == by_id([{"doc_id": r["doc_id"], "ids": encoded(content, r["text"], end_id)} for r in docs.collect()], "ids")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_cut_texts_equal_those_of_whole_texts(tokenizer, name):
    # Made-up strings of characters at which a cut could go wrong.
    rng = random.Random(3)
    characters = ["a", "B", "é", "e\u0301", "\u0301", "漢", "。", "’", "'s", "'ll", "7", "_", ",", ".", "$", "<", "|", " ", " ", " ", "\n", "\t", "\r\n", "\x1c", "\x00", "\x85", "\xa0", "\u2009", "\u3000", "\u180e", "\u200b", "<|endoftext|>", "😀", "İ", "Σ"]
    texts = [None, "", *("".join(rng.choices(characters, k=rng.randint(1, 25))) for _ in range(30_000))]
    content = tokenizer(name)
    ids, sizes = tokens.PieceEncoder(content).encode(pa.array(texts))
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes))):
        assert got.tolist() == encoded(content, text, 0)[:-1], repr(text)


def test_token_files_of_an_empty_table(spark, docs, tokenizer):
    assert token_files.encode_corpus(spark, docs.limit(0), new_folder(spark, "tokens"), tokenizer("byte_bpe_50k.json"), 2).count() == 0


@pytest.mark.parametrize("size", [64, 4096])
def test_packed_pieces_fill_sequences_without_gaps(docs, tokenizer, size):
    content = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, content, 1, size).collect()
    want = []
    for r in docs.collect():
        ids = encoded(content, r["text"], 1)
        want += [{"doc_id": r["doc_id"], "piece": k // size, "start": k, "length": len(ids[k : k + size]), "ids_crc32": crc(ids[k : k + size])} for k in range(0, len(ids), size)]
    columns = ["piece", "start", "length", "ids_crc32"]
    assert by_id(rows, *columns) == by_id(want, *columns)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for slots in sequences.values():
        slots.sort()
        assert [o for o, _ in slots] == [0, *np.cumsum([n for _, n in slots])[:-1].tolist()]
        assert sum(n for _, n in slots) <= size
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // size) * 1.05 + 1
    assert packing.pack_documents(docs.limit(0), content, 1, size).count() == 0


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 60), rng.integers(1, 5000, 60))}
    room, ranks = Counter(), Counter()
    for length, rank, first, each, offset in (plan := packing.plan_slots(counts, 100)):
        assert rank == ranks[length]
        following = [p[1] for p in plan if p[0] == length and p[1] > rank]
        ranks[length] = min(following, default=counts[length])
        for k in range(ranks[length] - rank):
            assert room[first + k // each] == offset + k % each * length
            room[first + k // each] += length
    assert ranks == counts and max(room.values()) <= 100


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words)}


def test_quality_measures_match_their_definitions(docs):
    rows = quality_rules.apply_rules(docs).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    want = [{"doc_id": r["doc_id"]} | measured(r["text"]) for r in docs.collect()]
    assert by_id(rows, *columns) == by_id(want, *columns)
    assert all(r["kept"] == (r["rejected_by"] is None) and not (r["kept"] and r["base_failed"]) for r in rows)


def test_the_order_of_rules_does_not_change_verdicts(docs, texts):
    pages = [quality_rules.Page(t) for t in texts]
    order = quality_rules.order_rules(docs)
    assert sorted(r.name for r in order) == sorted(r.name for r in quality_rules.RULES)
    verdict = lambda rules: [any(r.rejects(p) for r in rules) for p in pages]
    assert verdict(order) == verdict(quality_rules.RULES)
    assert order == quality_rules.order_rules(docs.repartition(3))


def test_the_filter_keeps_what_every_rule_passes_and_saves_work(docs, texts):
    kept = quality_rules.keep_good_documents(docs)
    judged = quality_rules.apply_rules(docs)
    assert kept.schema == docs.schema
    assert by_id(kept.collect()) == by_id(judged.where("kept").collect())
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0
    order, steps = quality_rules.order_rules(docs), {}
    for name, rules in (("best", order), ("worst", order[::-1])):
        pages = [quality_rules.Page(t) for t in texts]
        for page in pages:
            any(r.rejects(page) for r in rules)
        steps[name] = sum(page.steps for page in pages)
    assert steps["best"] < steps["worst"]
