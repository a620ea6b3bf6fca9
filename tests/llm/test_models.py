"""Learned scores: accuracy on documents that the fit has not seen."""

import random

import pytest

from tests.llm.conftest import invented
from zipscope.llm import quality_classifier, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; made-up insults mark toxic texts, symbols and capitals mark poor ones."""
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(900):
        toxic, poor = k % 5 == 0, k % 4 == 1
        words = invented(rng, rng.randint(60, 200)).split(" ")
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(("blorgface", "snurfling", "grumbleton")))
        text = " ".join(w.upper() + "!!###" for w in words) if poor else " ".join(words)
        rows.append((k, text, "en", "junk" if poor and k % 3 else "site"))
        labels.append((k, int(not poor), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, column, predicted):
    rows = scored.join(labels, "doc_id").where("doc_id >= 600").select(column, predicted).collect()
    return sum(bool(r[0]) == bool(r[1]) for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 600"))
    assert accuracy(toxicity.score_toxicity(docs, model), labels, "toxic", "predicted") > 0.97


def test_misspelled_terms_match_and_others_do_not():
    lexicon = toxicity.LexiconAutomaton(["idiotic", "vil*"], edits=1)
    assert [lexicon.match(w) for w in ("idiotic", "idi0tic", "idiotc", "idioticc", "idotc", "vilest", "wilest", "of")] == [0, 1, 1, 1, -1, 0, -1, -1]


def distance(a: str, b: str) -> int:
    """Edit distance by the whole table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_automaton_finds_the_fewest_edits_to_any_term(edits):
    rng = random.Random(edits)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))  # few letters, so that many words are near each other
    terms, stems = [word(rng.randint(4, 8)) for _ in range(12)], [word(5) for _ in range(3)]
    lexicon = toxicity.LexiconAutomaton([*terms, *(s + "*" for s in stems)], edits=edits, fuzzy_from=5)
    for text in [*terms, *(word(rng.randint(0, 10)) for _ in range(3000))]:
        best = min(distance(text, t) for t in terms)
        wanted = 0 if text.startswith(tuple(stems)) else best if best == 0 or (best <= edits and len(text) >= 5) else -1
        assert lexicon.match(text) == wanted, text


def test_learned_words_match_misspelled(spark):
    # Made-up texts; each insult shares its beginning with longer ones.
    rows = [(f"you {w} and {w}ic {invented(random.Random(k), 20)}", 1) for k in range(10) for w in ("idiot", "moron", "stupid")]
    rows += [(invented(random.Random(k), 30), 0) for k in range(100, 160)]
    lexicon = toxicity.LexiconAutomaton(list(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))))
    assert [lexicon.match(w) for w in ("idiot", "idiots", "1diot", "m0ron", "sttupid", "table")] == [0, 0, 1, 1, 1, -1]


def test_rare_insults_stay_beside_many_frequent_words(spark):
    # Made-up texts: 700 frequent words with five terms each, and a rarer one.
    frequent = " ".join(f"{k:03d}{k:03d}xyz" for k in range(700))
    rows = [(frequent + " blorgface" * (k < 5), 1) for k in range(10)] + [(invented(random.Random(k), 30), 0) for k in range(60)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"blorgface", "blor*"} <= set(terms)


def test_quotations_count_apart():
    import pyarrow as pa

    lexicon = toxicity.LexiconAutomaton(["idiotic"])
    plain, quoted = toxicity.features(pa.array(["you are idiotic and so on", 'they said "you are idiotic" and so on']), lexicon)
    assert plain[0] > 0 and plain[2] == 0 and quoted[0] == 0 and quoted[2] > 0


def test_quality_on_held_out_documents(labelled):
    from pyspark.sql import functions as F

    docs, labels = labelled
    model = quality_classifier.fit_quality(docs, labels.where("doc_id < 600"))
    scored = quality_classifier.score_quality(docs, model, F.col("doc_id")).select(F.col("keep").alias("doc_id"), (F.col("quality_score") >= 0.5).alias("good"))
    assert accuracy(scored, labels, "quality", "good") > 0.97


def test_models_take_odd_rows_and_missing_labels(docs, labelled):
    _, labels = labelled
    n = docs.count()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count() == n
    model = quality_classifier.fit_quality(docs, labels.limit(0))
    kept = quality_classifier.keep_good(docs, model)
    assert kept.count() == n and kept.columns == docs.columns
    assert quality_classifier.keep_good(docs.limit(0), model).count() == 0
