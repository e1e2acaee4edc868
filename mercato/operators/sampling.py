"""Seeded, exact and repeatable sampling of training rows.

Every random choice is a hash of a seed and the row's key (``xxhash64``), so results
do not depend on partitioning, row order or the number of executors.

Ranking rows inside a class with one window partitioned by the class would put a
whole class, possibly a third of the table, in a single task. Ranks are instead built
in two levels: rows are spread over hash buckets, each bucket is numbered by a window
partitioned by ``(class, bucket)``, and bucket offsets come from a small table of
per-bucket counts. A bucket is the leading bits of the hash, so the order is plain hash
order however many buckets there are; their number grows with the data, so that no task
holds more than about ``ROWS_PER_BUCKET`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import lexicon as LX
from mercato.functions import text as TX

SEED = 42
ROWS_PER_BUCKET = 50_000
VALID_SENTIMENTS = ["negative", "neutral", "positive"]


def seeded_hash(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def bucket_bits(n: int) -> int:
    """Leading hash bits that cut ``n`` rows into buckets of about ``ROWS_PER_BUCKET``."""
    return max(0, math.ceil(math.log2(max(n, 1) / ROWS_PER_BUCKET)))


def seeded_rank(df: DataFrame, key: str, seed: int = SEED, within=None, n_rows: int | None = None,
                bits: int | None = None) -> DataFrame:
    """Add ``rank``: a 0-based position in a random order fixed by ``seed``, counted
    within the groups of ``within`` (or over the whole table).

    The order is by (hash, key). ``bits`` leading hash bits name a row's bucket; they
    are taken from the row count when absent and never change the order."""
    within = list(within or [])
    if bits is None:
        bits = bucket_bits(n_rows if n_rows is not None else df.count())
    bucket = F.shiftright("_h", 64 - bits).cast("int") if bits else F.lit(0)
    staged = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_b", bucket)
    counts = staged.groupBy(*within, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # One row per (group, bucket): a running sum over this small table.
    prior = Window.partitionBy(*within).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(prior), F.lit(0))).drop("_c")
    w = Window.partitionBy(*within, "_b").orderBy("_h", key)
    ranked = staged.withColumn("_r", F.row_number().over(w) - 1)
    joined = ranked.join(offsets, [*within, "_b"])
    return joined.withColumn("rank", (F.col("_off") + F.col("_r")).cast("long")).drop("_h", "_b", "_r", "_off")


def shuffle_positions(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``position``: a permutation of 0..n-1 fixed by the seed."""
    return seeded_rank(df, key, seed).withColumnRenamed("rank", "position")


def valid_sentiment(df: DataFrame, col: str = "sentiment", classes=VALID_SENTIMENTS) -> DataFrame:
    """Rows whose label is exactly one of the classes (null, other spellings dropped)."""
    return df.filter(F.col(col).isin(list(classes)))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def largest_remainder_quotas(counts: DataFrame, label: str, share: float) -> DataFrame:
    """Per class, how many rows go to the held-out side: ``ceil(share * n)`` in total,
    ``floor(total * n_c / n)`` each, plus one for the classes with the largest
    remainders (ties by label) until the total is reached. ``counts`` has one row per
    class, so the windows here run over a handful of rows."""
    everything = Window.partitionBy()
    c = counts.withColumn("_n", F.sum("n_c").over(everything))
    c = c.withColumn("_total", F.ceil(F.lit(float(share)) * F.col("_n")).cast("long"))
    # The product of two row counts outgrows a long at tens of billions of rows.
    product = F.col("_total").cast("decimal(19,0)") * F.col("n_c").cast("decimal(19,0)")
    c = c.withColumn("_rem", (product % F.col("_n")).cast("long"))
    c = c.withColumn("_base", ((product - F.col("_rem")) / F.col("_n")).cast("long"))
    c = c.withColumn("_extra", F.col("_total") - F.sum("_base").over(everything))
    order = Window.orderBy(F.desc("_rem"), F.col(label))
    c = c.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_pos") <= F.col("_extra"), 1).otherwise(0)
    return c.select(label, "n_c", quota.alias("quota"))


def stratified_split(df: DataFrame, key: str, label: str, share: float = 0.2, seed: int = SEED,
                     held: str = "test", rest: str = "train") -> DataFrame:
    """Add ``split``: ``ceil(share * n)`` rows are ``held``, allotted to classes by
    largest remainder; which rows of a class are held is fixed by the seed."""
    n = df.count()
    quotas = largest_remainder_quotas(class_counts(df, label), label, share)
    ranked = seeded_rank(df, key, seed, within=[label], n_rows=n)
    j = ranked.join(F.broadcast(quotas.select(label, "quota")), label)
    return j.withColumn("split", F.when(F.col("rank") < F.col("quota"), F.lit(held)).otherwise(F.lit(rest))).drop("quota")


def three_way_split(df: DataFrame, key: str, label: str, held_share: float = 0.25, test_share: float = 0.3,
                    seed: int = SEED) -> DataFrame:
    """Add ``split``: train, validation and test. ``ceil(held_share * n)`` rows are
    held out by largest remainder, then ``ceil(test_share * held)`` of those become
    test, again keeping class shares; the rest of the held rows are validation.

    Held rows of a class are the first ``quota`` in its seeded order, so the test
    rows are the first ``test quota`` of those: one ranking serves both splits."""
    n = df.count()
    q1 = largest_remainder_quotas(class_counts(df, label), label, held_share)
    held_counts = q1.select(label, F.col("quota").alias("n_c"))
    q2 = largest_remainder_quotas(held_counts, label, test_share).select(label, F.col("quota").alias("q_test"))
    quotas = q1.select(label, F.col("quota").alias("q_held")).join(q2, label)
    ranked = seeded_rank(df, key, seed, within=[label], n_rows=n)
    j = ranked.join(F.broadcast(quotas), label)
    split = (
        F.when(F.col("rank") < F.col("q_test"), F.lit("test"))
        .when(F.col("rank") < F.col("q_held"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return j.withColumn("split", split).drop("q_held", "q_test")


def lowest_share(key: str, share: Column, seed: int = SEED) -> Column:
    """Whether a row is in the first ``share`` of the seeded order, by its hash alone."""
    limit = share * float(1 << 64) - float(1 << 63)
    return seeded_hash(seed, key).cast("double") <= limit


def downsample(df: DataFrame, key: str, label: str, caps: dict, keep, seed: int = SEED) -> DataFrame:
    """Keep every row of the ``keep`` classes and at most ``caps[c]`` rows of each
    capped class, drawn without replacement in seeded order; other labels vanish.

    Only rows below a hash threshold are ranked. It follows from the class's count, with
    room for chance; where too few rows fall below it, the whole class is ranked."""
    capped = df.filter(F.col(label).isin(list(caps)))
    counts = {r[label]: r["n_c"] for r in class_counts(capped, label).collect()}

    def drawn_from(room: float) -> DataFrame:
        share = F.lit(1.0)
        for c, n in counts.items():
            share = F.when(F.col(label) == c, F.lit(min(1.0, (caps[c] + room * (caps[c] ** 0.5 + 1)) / n))).otherwise(share)
        return capped.filter(lowest_share(key, share, seed))

    few = drawn_from(6)
    found = {r[label]: r["n_c"] for r in class_counts(few, label).collect()}
    if any(found.get(c, 0) < min(caps[c], n) for c, n in counts.items()):
        few, found = capped, counts
    cap = F.lit(0)
    for c in counts:
        cap = F.when(F.col(label) == c, F.lit(int(caps[c]))).otherwise(cap)
    drawn = seeded_rank(few, key, seed, within=[label], n_rows=sum(found.values())).filter(F.col("rank") < cap)
    return df.filter(F.col(label).isin(list(keep))).unionByName(drawn.drop("rank"))


def swap_words(df: DataFrame, text: str, out: str, seed_hash1: Column, seed_hash2: Column,
               max_swaps: int = 2) -> DataFrame:
    """Add ``out``: the text with up to ``min(max_swaps, n // 3)`` distinct, seeded
    positions swapped in turn with their right neighbour (a position on the last word
    does nothing); texts under three words are kept unchanged. Words are split on
    white space and rejoined with single spaces.

    The word array and the positions are computed once as columns; two swaps applied
    in turn are one permutation of positions, so the result is a single ``transform``
    that reads the stored word array."""
    t = F.col(text)
    staged = df.withColumn("_w", TX.words(t)).withColumn("_n", F.size("_w"))
    n = F.col("_n")
    staged = staged.withColumn("_k", F.least(F.lit(max_swaps), F.floor(n / 3)))
    staged = staged.withColumn("_p1", F.pmod(seed_hash1, F.greatest(n, F.lit(1))))
    raw2 = F.pmod(seed_hash2, F.greatest(n - 1, F.lit(1)))
    staged = staged.withColumn("_p2", F.when(raw2 >= F.col("_p1"), raw2 + 1).otherwise(raw2))

    def through(i: Column, p: Column, active: Column) -> Column:
        live = active & (p < n - 1)
        return F.when(live & (i == p), i + 1).when(live & (i == p + 1), i - 1).otherwise(i)

    def pick(x: Column, i: Column) -> Column:
        j = through(through(i, F.col("_p2"), F.col("_k") >= 2), F.col("_p1"), F.col("_k") >= 1)
        return F.element_at(F.col("_w"), (j + 1).cast("int"))

    swapped = F.array_join(F.transform("_w", pick), " ")
    return staged.withColumn(out, F.when(n < 3, t).otherwise(swapped)).drop("_w", "_n", "_k", "_p1", "_p2")


def insert_term(df: DataFrame, text: str, seed_hash1: Column, seed_hash2: Column,
                terms=LX.INSERTION_TERMS) -> DataFrame:
    """Add ``augmented`` and ``inserted``: one seeded term at a seeded position 0..n
    (ends included) when the text has more than three words."""
    t = F.col(text)
    staged = df.withColumn("_w", TX.words(t)).withColumn("_n", F.size("_w"))
    w, n = F.col("_w"), F.col("_n")
    term = F.element_at(F.array(*[F.lit(x) for x in terms]), (F.pmod(seed_hash1, F.lit(len(terms))) + 1).cast("int"))
    staged = staged.withColumn("_pos", F.pmod(seed_hash2, n + 1).cast("int")).withColumn("_term", term)
    pos = F.col("_pos")
    grown = F.concat(F.slice(w, 1, pos), F.array(F.col("_term")), F.slice(w, pos + 1, F.greatest(n - pos, F.lit(1))))
    do = n > 3
    augmented = (F.when(t.isNull(), F.lit(None).cast("string"))
                 .when(do, F.array_join(grown, " ")).otherwise(F.array_join(w, " ")))
    return staged.withColumn("augmented", augmented).withColumn("inserted", F.when(do, F.col("_term"))).drop(
        "_w", "_n", "_pos", "_term")


OVERSAMPLE_CHUNK = 100_000


def oversample(df: DataFrame, key: str, label: str, text: str, grow=("negative", "positive"),
               factor: int = 3, seed: int = SEED) -> DataFrame:
    """Grow each class of ``grow`` towards ``min(largest // 2, factor * count)`` with
    word-swapped copies of its own rows drawn with replacement; never shrinks a class.

    Returns the original rows (``augmented`` false) and the copies (true). The copies
    are generated in chunks of ``OVERSAMPLE_CHUNK`` draws so that no task creates an
    unbounded number of rows; each draw picks a source by its seeded rank."""
    counts = class_counts(df, label)
    # One row per class: the largest class comes from a window over this tiny table.
    m = F.max("n_c").over(Window.partitionBy())
    target = F.least(F.floor(m / 2), F.lit(factor) * F.col("n_c"))
    need = F.when(F.col(label).isin(list(grow)), F.greatest(target - F.col("n_c"), F.lit(0))).otherwise(F.lit(0))
    plan = counts.withColumn("need", need.cast("long")).filter(F.col("need") > 0)
    chunks = plan.select(
        label, "n_c", "need",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("need") / OVERSAMPLE_CHUNK).cast("long") - 1)).alias("chunk"),
    )
    lo = F.col("chunk") * OVERSAMPLE_CHUNK
    hi = F.least((F.col("chunk") + 1) * OVERSAMPLE_CHUNK, F.col("need")) - 1
    draws = chunks.repartition(label, "chunk").select(label, "n_c", F.explode(F.sequence(lo, hi)).alias("draw"))
    draws = draws.withColumn("rank", F.pmod(seeded_hash(seed, label, "draw"), F.col("n_c")).cast("long")).drop("n_c")
    ranked = seeded_rank(df, key, seed + 1, within=[label])
    src = ranked.join(draws, [label, "rank"])
    h1 = seeded_hash(seed, label, "draw", F.lit(1))
    h2 = seeded_hash(seed, label, "draw", F.lit(2))
    extra = swap_words(src, text, "_swapped", h1, h2).select(
        key, label, F.col("_swapped").alias(text), F.lit(True).alias("augmented"))
    base = df.select(key, label, text, F.lit(False).alias("augmented"))
    return base.unionByName(extra)


def assign_batches(df: DataFrame, key: str, size: int = 32, seed: int = SEED, length_col: str | None = None,
                   length_step: int = 16) -> DataFrame:
    """Add ``batch``: rows in a seeded random order cut into batches of ``size``, the
    last one partial. With ``length_col`` rows of similar length (``length //
    length_step``) are ordered together first, so batches hold texts of similar
    length; the order inside each length group stays random."""
    if length_col is None:
        ranked = shuffle_positions(df, key, seed)
    else:
        grouped = df.withColumn("_lb", F.floor(F.col(length_col) / length_step))
        within = seeded_rank(grouped, key, seed, within=["_lb"])
        counts = grouped.groupBy("_lb").agg(F.count(F.lit(1)).alias("_c"))
        # One row per length group: a running sum over this small table.
        prior = Window.orderBy("_lb").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(prior), F.lit(0))).drop("_c")
        ranked = within.join(F.broadcast(offsets), "_lb").withColumn(
            "position", F.col("_off") + F.col("rank")).drop("_lb", "_off", "rank")
    return ranked.withColumn("batch", F.floor(F.col("position") / size).cast("int"))
