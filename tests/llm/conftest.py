import os
import random

import pytest

VOCABULARY = [a + b for a in ("ta", "or", "mi", "sel", "dun", "ké", "wo") for b in ("ra", "st", "lin", "", "ö", "x9")]


def invented(rng: random.Random, n: int) -> str:
    """Made-up prose with punctuation and line ends."""
    return "".join(rng.choice(VOCABULARY) + rng.choice((" ", " ", " ", " ", ", ", ".\n", " ")) for _ in range(n))


#: Columns beside the documents' own whose names an operator could use itself.
CLASHING = ["id", "key", "row", "kept", "part", "length", "ranges", "label"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd and ordinary texts: null, empty, white space, repeated, very long, with copied passages."""
    rng = random.Random(5)
    plain = [invented(rng, rng.randint(1, 400)) for _ in range(40)]
    passage = invented(rng, 120)
    # Made-up credentials and contact data, built for these tests.
    parts = ["password=abcdef123", "Token: 'x.y/z+12=='", "secret = abc", "AKIA" + "Q7" * 9, "AKIA12", "0123456789abcdef" * 2, "joe.b@mail.example.com", "a@b", "10.20.30.40", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999 x", "+12", "token=token=abcdefgh", "x@y.z@w.example.org"]
    odd = [None, "", " ", "\n\n", "é", "a", "  two  spaces ", "tab\tand\x0bmore\xa0space \xa0", "<|endoftext|> is text", "😀 " * 30, "a" * 1500, "ab" * 900]
    mixed = [" ".join(rng.sample(parts, 5) + [invented(rng, 30)] + rng.sample(parts, 4)) for _ in range(25)]
    copied = [invented(rng, 20) + passage + invented(rng, k) for k in range(12)]
    edited = [plain[0].replace(" ", " ok ", k) for k in range(4)]
    return odd + plain + plain[:5] * 3 + mixed + copied + edited + [invented(rng, 30_000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with clashing columns; one id is missing and one repeats."""
    rows = [(None if k == 3 else 7 if k == 8 else k, t, "en", f"src{k % 3}", None if t is None else len(t), *["x"] * len(CLASHING)) for k, t in enumerate(texts)]
    names = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {names}").repartition(5)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")

    def read(name: str) -> str:
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            return f.read()

    return read


def by_id(rows, *columns):
    """Rows as a sorted list of (id, ...), so that repeated and missing ids compare too."""
    return sorted((tuple(r[c] for c in ("doc_id", *columns)) for r in rows), key=repr)
