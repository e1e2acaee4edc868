"""Laws of the seeded sampling jobs: exact per-class counts, permutations, repeatable
under any partitioning, and augmentation that keeps the words."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from mercato.operators import sampling as SM
from mercato.plans import training_jobs as T


def _valid_counts(spark, d):
    rows = SM.valid_sentiment(spark.read.parquet(f"{d}/news_clean.parquet")).groupBy("sentiment").count().collect()
    return {r["sentiment"]: r["count"] for r in rows}


def _largest_remainder(counts, share):
    n = sum(counts.values())
    total = math.ceil(share * n)
    base = {c: total * v // n for c, v in counts.items()}
    rem = sorted(counts, key=lambda c: (-(total * counts[c] - base[c] * n), c))
    for c in rem[: total - sum(base.values())]:
        base[c] += 1
    return base, total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_split_counts(spark, folder):
    d = data_dir(folder)
    counts = _valid_counts(spark, d)
    quotas, total = _largest_remainder(counts, 0.2)
    rows = T.stratified_test_split(spark, d).collect()
    test = Counter(r["sentiment"] for r in rows if r["split"] == "test")
    assert sum(test.values()) == total
    assert dict(test) == {k: v for k, v in quotas.items() if v}
    assert len({r["article_id"] for r in rows}) == len(rows) == sum(counts.values())


def test_three_way_split_counts(spark):
    d = data_dir("sf0.01")
    counts = _valid_counts(spark, d)
    held, held_total = _largest_remainder(counts, 0.25)
    test, test_total = _largest_remainder({k: v for k, v in held.items()}, 0.3)
    rows = T.three_way_split(spark, d).collect()
    c = Counter(r["split"] for r in rows)
    assert c["test"] == test_total and c["validation"] == held_total - test_total
    assert c["train"] == sum(counts.values()) - held_total


def test_shuffle_is_a_permutation_and_partition_free(spark):
    d = data_dir("sf0.01")
    a = {r["article_id"]: r["position"] for r in T.seeded_shuffle(spark, d).collect()}
    df = spark.read.parquet(f"{d}/news_clean.parquet").select("article_id").repartition(7)
    b = {r["article_id"]: r["position"] for r in SM.shuffle_positions(df, "article_id", 42).collect()}
    assert sorted(a.values()) == list(range(len(a)))
    assert a == b
    c = {r["article_id"]: r["position"] for r in SM.shuffle_positions(df, "article_id", 7).collect()}
    assert c != a


def test_batches_of_32(spark):
    d = data_dir("sf0.01")
    sizes = Counter(r["batch"] for r in T.assign_training_batches(spark, d).collect())
    n = sum(sizes.values())
    nb = math.ceil(n / 32)
    assert sorted(sizes) == list(range(nb))
    assert all(sizes[b] == 32 for b in range(nb - 1)) and sizes[nb - 1] == n - 32 * (nb - 1)


def test_balance_counts(spark):
    d = data_dir("sf0.01")
    counts = _valid_counts(spark, d)
    rows = T.balance_clean_news(spark, d).collect()
    got = Counter(r["sentiment"] for r in rows)
    assert got["negative"] == counts["negative"] and got["positive"] == counts["positive"]
    assert got["neutral"] == min(80, counts["neutral"])
    assert sorted(r["position"] for r in rows) == list(range(len(rows)))


def test_oversample_counts(spark):
    d = data_dir("sf0.01")
    counts = _valid_counts(spark, d)
    m = max(counts.values())
    rows = T.oversample_minority_classes(spark, d).collect()
    got = Counter(r["sentiment"] for r in rows)
    for c, n in counts.items():
        want = max(n, min(m // 2, 3 * n)) if c in ("negative", "positive") else n
        assert got[c] == want


def test_swap_words_keeps_words(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame([(1, "a b c d e f g"), (2, "one two"), (3, None), (4, "x  y\tz w")], "id long, t string")
    h1 = SM.seeded_hash(42, "id", F.lit(1))
    h2 = SM.seeded_hash(42, "id", F.lit(2))
    out = {r["id"]: r["s"] for r in SM.swap_words(df, "t", "s", h1, h2).collect()}
    assert sorted(out[1].split()) == list("abcdefg")
    assert sum(a != b for a, b in zip(out[1].split(), "a b c d e f g".split())) <= 4
    assert out[2] == "one two" and out[3] is None
    assert sorted(out[4].split()) == ["w", "x", "y", "z"]


def test_insert_term_round_trip(spark):
    df = spark.createDataFrame([(i, "w1 w2 w3 w4 w5") for i in range(20)] + [(99, "a b c")], "id long, t string")
    h1 = SM.seeded_hash(42, "id", F.lit(3))
    h2 = SM.seeded_hash(42, "id", F.lit(4))
    for r in SM.insert_term(df, "t", h1, h2).collect():
        if r["id"] == 99:
            assert r["inserted"] is None and r["augmented"] == "a b c"
            continue
        words = r["augmented"].split()
        i = words.index(r["inserted"])
        assert words[:i] + words[i + 1:] == "w1 w2 w3 w4 w5".split()


def test_batches_by_a_length_column(spark):
    d = data_dir("sf0.01")
    df = spark.read.parquet(f"{d}/news_clean.parquet").select("article_id", F.length("content_clean").alias("n"))
    df = df.fillna({"n": 0})
    rows = SM.assign_batches(df, "article_id", 32, 42, length_col="n").collect()
    sizes = Counter(r["batch"] for r in rows)
    nb = math.ceil(len(rows) / 32)
    assert sorted(sizes) == list(range(nb)) and all(sizes[b] == 32 for b in range(nb - 1))
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch"], []).append(r["n"] // 16)
    firsts = [min(by_batch[b]) for b in range(nb)]
    assert firsts == sorted(firsts)


def test_rank_does_not_depend_on_the_number_of_buckets(spark):
    df = spark.range(5000).select("id", (F.col("id") % 3).alias("c"))
    ranks = [{r["id"]: r["rank"] for r in SM.seeded_rank(df, "id", within=["c"], bits=b).collect()} for b in (0, 2, 6)]
    assert ranks[0] == ranks[1] == ranks[2]


def test_quotas_of_very_large_classes(spark):
    counts = spark.createDataFrame([("a", 10_000_000_000), ("b", 10_000_000_001), ("c", 3)], "label string, n_c long")
    quotas = {r["label"]: r["quota"] for r in SM.largest_remainder_quotas(counts, "label", 0.2).collect()}
    assert quotas == {"a": 2_000_000_000, "b": 2_000_000_000, "c": 1}


def test_length_grouped_batches(spark):
    rows = T.length_grouped_batches(spark, data_dir("sf0.01")).collect()
    m = max(1, min(50, len(rows) // 128))
    sizes = Counter(r["batch"] for r in rows)
    assert sorted(sizes) == list(range(len(sizes))) and all(sizes[b] == 32 for b in range(len(sizes) - 1))
    by_batch = {b: [r["length"] for r in rows if r["batch"] == b] for b in sizes}
    assert all(max(by_batch[b + 1]) <= min(by_batch[b]) for b in range(len(sizes) - 1) if b // m == (b + 1) // m)


def test_downsampling_draws_the_first_rows_of_the_seeded_order(spark):
    """Also where the hash threshold lets too few rows through."""
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, "b").otherwise("c").alias("label"))
    for caps in ({"c": 80}, {"c": 80, "b": 5000}, {"c": 1, "b": 0}):
        got = Counter(r["label"] for r in SM.downsample(df, "id", "label", caps, ["a"]).collect())
        sizes = {"b": 286, "c": 1714}
        assert got == Counter({"a": 1000} | {c: min(n, sizes[c]) for c, n in caps.items() if n})
    ranked = SM.seeded_rank(df, "id", within=["label"])
    want = {r["id"] for r in ranked.filter("label = 'c' and rank < 80").collect()}
    assert {r["id"] for r in SM.downsample(df, "id", "label", {"c": 80}, []).collect()} == want
