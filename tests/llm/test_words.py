"""Spelling variants and languages on small made-up texts."""

import random
from collections import Counter

import pytest

from mercato.llm import languages, spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(n)]


@pytest.mark.parametrize("block", [512, 7])
def test_spellings_match_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # small blocks divide the groups
    rng = random.Random(2)
    used = [w for w in _words(400, 1) for _ in range(rng.choice((1, 2, 3, 5, 9, 30)))]
    rng.shuffle(used)
    texts = [" ".join(used[i::20]) for i in range(20)] + [None, "", "1 2 _ 3", "AAAAA-aaaaa Aaaaa ÉÉÉÉÉ ééééé"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    counts = Counter(spelling.LETTERS.findall(" ".join(t for t in texts if t).replace("A", "a")))
    want = _expected({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    got = {r[0]: tuple(r)[1:] for r in spelling.group_spellings(table).collect()}
    assert len(want) > 150 and got == want


def test_forms_are_followed_to_the_last(spark):
    chain = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}" if i < 40 else None) for i in range(41)], "word string, form string")
    assert {r["root"] for r in spelling.find_roots(chain).collect()} == {"w40"}


def test_languages_of_held_out_texts(spark):
    """Two made-up languages with their own syllables; most test words are new."""
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "ein"]}
    rng = random.Random(4)

    def text(lang, n):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(2, 6))) for _ in range(n))

    rows = [(lang, text(lang, 50), "x") for lang in syllables for _ in range(30)] + [(None, "ka lo", "x"), ("aa", None, "x")]
    model = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string, language string").drop("language"))
    cases = [(lang, text(lang, n)) for lang in syllables for n in (1, 3, 40) for _ in range(10)]
    cases += [("und", t) for t in (None, "", " 12 ½ _ !")] + [("aa", "Ka" * 300_000)]
    got = model.identify(spark.createDataFrame(cases, "want string, text string")).collect()
    assert all(r["language"]["name"] == r["want"] and 0 <= r["language"]["score"] <= 1 for r in got)


def test_remembered_words_may_run_out(monkeypatch):
    import numpy as np

    monkeypatch.setattr(languages, "REMEMBERED", 8)
    logs = np.log([[0.9, 0.1], [0.1, 0.9]])
    scorer = languages.Scorer(["one"], logs[:1], ["a", "b"], logs)
    text = " ".join(f"{'a' * i} {'b' * i} {'a' * i}" for i in range(1, 30)) + " one"
    assert scorer.score(text) == pytest.approx(29 * (2 * logs[0] + logs[1]) + logs[0])
    assert scorer.score("日本") == pytest.approx([0, 0]) and scorer.score("12") is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert spelling.group_spellings(none).count() == 0
    model = languages.learn_languages(none)
    assert model.identify(none).count() == 0
    assert model.identify(spark.createDataFrame([("a b",)], "text string")).first()["language"] == ("und", 0.0)
