import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: prose from a small vocabulary, exact and near copies, nulls, empty
    and odd texts, a repeated row, and a column whose name operators use themselves."""
    import random

    rng = random.Random(5)
    words = [a + b for a in "ba be bi bo ka ke ki ko ma me mi mo".split() for b in "n r s t l".split()]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 160))) for _ in range(60)]
    for i in range(0, 12, 2):
        near = texts[i].split(" ")
        near[rng.randrange(5, 50)] = "changed"
        texts += [texts[i], " ".join(near)]
    texts += [None, "", " \n\t", "one", "One two", "Ünï  çödé,\n\n日本 text", "line\nline\nline", "word " * 3000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, 0), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rank long").repartition(5)
