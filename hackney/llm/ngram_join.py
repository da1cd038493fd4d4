"""Find all near copies by the Jaccard similarity of their word shingles, without comparing all pairs.

Every text becomes its set of hashed shingles, texts with one set are treated as one, and
sets link when their similarity reaches the limit.  The join is exact.

*Prefixes.*  Order every set by hash.  Two sets that may differ in few members share some
of their first ones: with ``m`` members that a partner may lack, the first ``m + k`` members
of both have at least ``k`` in common.  Only these prefixes are indexed, and a pair is a
candidate only if it shares enough of them.

*Rare members* stand in the index alone.  A member is rare if at most ``common`` prefixes
have it, so the pairs it makes are few.

*Frequent members* make no pairs alone.  A set needs to share a combination of at least
``k`` members, so a set with fewer frequent ones than that is found by its rare ones.  Sets
that are made of frequent members are large families of near copies.  A family has a core,
the members that most of its sets hold, and each set is described by its difference from
the core.  One set, the hub, has the most room left for differences: two sets that share none
of their differences can only be linked if the hub is linked to them too.  So links with the
hub join most of a family in a number of steps that grows with its size.  Whatever is not
linked to the hub must share a number of differences with a partner.  Differences that no
other set of the family has can't be shared, so most such sets turn out to have no partner
at all, and the rest are found by prefixes of the differences that several sets have.
The core only decides how short the differences are, never the result, so a few sets of
the family are enough to find it.

Candidates are checked against their whole sets, and the links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import SPACES, chunks, materialize, split_words, table
from hackney.operators.components import connected_components
from hackney.operators.joins import checked_broadcast

COMMON = 64
CORE_SETS = 16
NUMBERS = 2_000_000  # row numbers that go to every task, about 130 MB; more are joined by a shuffle
SPARE = 16  # differences that prefixes of sets far from a core have in common, so that the rarest can be picked
_RANDOM = np.random.default_rng(20_011)
_BYTE = _RANDOM.integers(-(2**63), 2**63 - 1, (64, 256), dtype=np.int64)
_ODD = _RANDOM.integers(-(2**63), 2**63 - 1, 64, dtype=np.int64) | 1


def _mix(x: np.ndarray, by: int) -> np.ndarray:
    """Spread 64-bit values; a bijection, so it makes no collisions."""
    x = x.view(np.uint64)
    x = (x ^ (x >> np.uint64(33))) * _ODD[by].view(np.uint64)
    return (x ^ (x >> np.uint64(29))).view(np.int64)


def word_hashes(flat: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word: the sum of a random number for every byte and place."""
    if not len(flat):
        return np.zeros(0, np.int64)
    ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1, flat.offset * 4)
    data = np.frombuffer(flat.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    starts = (ends[:-1] - ends[0]).astype(np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(ends))
    value = _BYTE[place & 63, data]
    if (far := place > 63).any():
        value[far] *= _ODD[0] ** (place[far] >> 6)  # every block of a long word has its own factor
    return np.add.reduceat(value, starts)


def shingle_sets(text: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has its whole sequence as one shingle, one without words none.
    """
    counts, flat = split_words(text, lower=True)
    hashes = word_hashes(flat)
    full = hashes[: max(0, len(hashes) - width + 1)] * _ODD[0]
    for k in range(1, width):
        full = full + hashes[k : len(hashes) - width + 1 + k] * _ODD[k]
    full = _mix(full, 62)
    out, start = [], 0
    for n in counts.tolist():
        if n >= width:
            s = np.sort(full[start : start + n - width + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        else:
            out.append(_mix(np.array([(hashes[start : start + n] * _ODD[:n]).sum() + n]), 61) if n else np.zeros(0, np.int64))
        start += n
    return out


def _may_lack(n, percent: int):
    """Members of a set of ``n`` that a linked set may lack."""
    return n - (percent * n + 99) // 100


def _shared(n, percent: int):
    """``k``: how many members the prefixes of a linked pair share at least."""
    return 1 + (100 - percent) * n * 35 // 10_000


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(id, n, k1, k2, prefix)``: the size, a 128-bit digest and the prefix of every row's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            sets = shingle_sets(part.column("text"), width)
            # a set too small to lie in a larger linked set links only with its copies, which the digest finds
            prefixes = [s[: _may_lack(len(s), percent) + _shared(len(s), percent)] if 100 * len(s) // percent > len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 *[pa.array([int(_mix(s, by).sum()) for s in sets], pa.int64()) for by in (59, 60)],
                 pa.array(prefixes, pa.list_(pa.int64()))], names=["id", "n", "k1", "k2", "prefix"])

    kind = dict(docs.dtypes)["id"]
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, n long, k1 long, k2 long, prefix array<long>")


def _whole_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``(id, members)`` of the rows whose id is in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shingle_sets(part.column("text"), width), pa.list_(pa.int64()))],
                                             names=["id", "members"])

    wanted = docs.select("id", "text").join(checked_broadcast(ids.select("id")), "id", "left_semi")
    return wanted.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, members array<long>")


def _linked(percent: int) -> Column:
    """Whether the sets ``x_set`` and ``y_set`` reach the limit, in whole numbers."""
    both = F.size(F.array_intersect("x_set", "y_set"))
    return 100 * both >= percent * (F.size("x_set") + F.size("y_set") - both)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (x, y) with both whole sets; only one of the two sets is shuffled with each pair."""
    right = pairs.join(sets.select(F.col("id").alias("y"), F.col("members").alias("y_set")), "y")
    return right.join(sets.select(F.col("id").alias("x"), F.col("members").alias("x_set")), "x")


def _cores(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(y, core, often)`` per family: what most of a few of its sets hold, and what else several of them do."""
    every = F.greatest(F.lit(1), F.floor(F.col("m") / CORE_SETS))
    sizes = members.groupBy("y").agg(F.count(F.lit(1)).alias("m"))
    asked = members.join(sizes, "y").where(F.pmod(F.xxhash64("x"), every) == 0).select("x", "y")
    held = asked.join(sets.select(F.col("id").alias("x"), F.explode("members").alias("t")), "x").groupBy("y", "t").agg(
        F.count(F.lit(1)).alias("held")).groupBy("y").agg(F.collect_list(F.when(F.col("held") > 1, F.struct("t", "held"))).alias("held"))
    return held.join(asked.groupBy("y").agg(F.count(F.lit(1)).alias("m")), "y").select(
        "y", *[F.expr(f"transform(filter(held, h -> 2 * h.held {size} m), h -> h.t)").alias(name) for name, size in (("core", ">"), ("often", "<="))])


def _family_pairs(crowded: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links with the hubs, and candidate pairs within families.

    ``crowded`` has ``x, n, f`` and ``frequent``: the frequent members by which x may meet others.
    Two sets link if their rooms and ``each`` for every difference they share add up to 0 or more.
    """
    each = 2 * (100 + percent)
    meets = crowded.select("x", "f", F.explode("frequent").alias("t"))
    # a family is named after the set with the most frequent members
    names = meets.groupBy("t").agg(F.max(F.struct("f", "x")).alias("top")).select("t", F.col("top.x").alias("y"))
    members = materialize(meets.join(names, "t").select("x", "y").distinct(), "family_members")
    core, often = (F.coalesce(c, F.array().cast("array<bigint>")) for c in ("core", "often"))
    added = F.array_except("x_set", core)
    apart = members.join(sets.select(F.col("id").alias("x"), F.col("members").alias("x_set")), "x").join(_cores(members, sets), "y", "left").select(
        "x", "y", F.size("x_set").cast("long").alias("n"),
        F.concat(*map(F.sort_array, (F.array_except(added, often), F.array_intersect(added, often), F.array_except(core, "x_set")))).alias("diff"))
    # differences are in one order in all sets of a family, those that few others have first
    apart = apart.withColumn("d", F.size("diff").cast("long"))
    apart = materialize(apart.withColumn("room", (100 - percent) * F.col("n") - (100 + percent) * F.col("d")), "differences")
    hubs = apart.groupBy("y").agg(F.max(F.struct("room", "x", "n", "d")).alias("hub"))
    with_hub = apart.join(checked_broadcast(hubs), "y").select("x", "y", "room", "hub", "n", "d")
    sure = F.col("room") + F.col("hub.room") >= 0
    may = (100 + percent) * F.abs(F.col("d") - F.col("hub.d")) <= (100 - percent) * (F.col("n") + F.col("hub.n"))
    doubtful = with_hub.where(~sure & may & (F.col("x") != F.col("hub.x"))).select("x", F.col("hub.x").alias("y"), F.col("y").alias("family"))
    linked = with_hub.where(sure | (F.col("x") == F.col("hub.x"))).select("x", "y", F.col("hub.x").alias("hub")).union(
        _with_sets(doubtful, sets).where(_linked(percent)).select("x", F.col("family").alias("y"), F.col("y").alias("hub")))
    linked = materialize(linked, "hub_links")

    # No partner has more room than the hub, and only sets that aren't linked to it look for partners: they have less room than it lacks.
    # Linked sets of n members differ in (100 - percent) * n / percent at most, so all other differences from the core are shared.
    lack = F.when(F.col("linked"), F.col("hub.room") + 1 - F.col("room")).otherwise(-F.col("room") - F.col("hub.room"))
    least = F.greatest(F.lit(1), F.ceil(lack / each), F.col("d") - F.expr(f"{100 - percent} * n div {percent}"))
    seekers = with_hub.join(linked.select("x", "y", F.lit(True).alias("linked")), ["x", "y"], "left").fillna(False, ["linked"]).withColumn(
        "least", least).where("d >= least").withColumn("sure", F.least(F.lit(SPARE), "least"))
    # only differences that another set of the family has too can be shared
    single = materialize(seekers.join(apart.select("x", "y", "diff"), ["x", "y"]).select(
        "y", "x", "d", (F.col("least") - F.col("sure")).alias("unlisted"), "linked", "room", "sure", F.explode(
            F.slice("diff", F.lit(1), (F.col("d") - F.col("least") + F.col("sure")).cast("int"))).alias("u")), "single_differences")
    shared = single.join(single.groupBy("y", "u").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), ["y", "u"]).groupBy(
        "y", "x", "d", "unlisted", "linked", "room", "sure").agg(F.sort_array(F.collect_list(F.struct("held", "u"))).alias("us"), F.count(F.lit(1)).alias("q"))
    index = shared.where("q >= sure").withColumn("need", F.least(F.lit(3), "sure"))
    index = index.select("y", "x", "d", "q", "unlisted", "linked", "need", "room", F.explode(
        F.slice("us.u", F.lit(1), (F.col("q") - F.col("sure") + F.col("need")).cast("int"))).alias("u"))
    index = materialize(index, "difference_index")
    other = index.select("y", "u", *[F.col(c).alias(f"z_{c}") for c in ("x", "d", "q", "unlisted", "linked", "need", "room")])
    # Lists follow one order, so what the shorter of two lists has of the shared differences is in both, and the rest is unlisted there.
    most = F.least("d", "z_d", F.least("q", "z_q") + F.greatest("unlisted", "z_unlisted"))
    found = (index.where("NOT linked").join(other, ["y", "u"]).where("x != z_x AND (z_linked OR x < z_x)")
             .where(F.col("room") + F.col("z_room") + each * most >= 0)
             .groupBy("y", "x", "z_x").agg(F.count(F.lit(1)).alias("both"), F.first(F.least("need", "z_need")).alias("need"))
             .where("both >= need"))
    return (linked.where("x != hub").select("x", F.col("hub").alias("y")),
            found.select(F.least("x", "z_x").alias("x"), F.greatest("x", "z_x").alias("y")))


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
                     common: int = COMMON) -> DataFrame:
    """``(id, n_shingles, component)`` per row of ``docs``.

    Words end at ASCII white space and ignore the case of A-Z.  Two rows link when the
    Jaccard similarity of their sets of ``width``-word shingles is ``percent`` % or more;
    ``component`` is the smallest id reachable by links.  Null, empty and blank texts have no
    shingles and are alone.  Rows that repeat an id are one node with the links of all their
    texts.  Rows without an id get no component and link nothing.  ``common`` only moves work between the two ways
    of finding pairs: it never changes the result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = materialize(_sets(docs, width, percent).withColumn("nr", F.monotonically_increasing_id()), "shingle_sets")
    known = sets.where("id IS NOT NULL AND n > 0")
    same = known.groupBy("k1", "k2", "n").agg(F.min(F.struct("id", "nr")).alias("first"), F.count(F.lit(1)).alias("copies"))
    single = materialize(same.select("k1", "k2", "n", F.col("first.id").alias("x"), F.col("first.nr").alias("kept"), "copies"), "distinct_sets")
    # prefixes stay where they are: only the numbers of repeated sets travel
    repeated = materialize(known.select("k1", "k2", "n", "nr").join(single.where("copies > 1").select("k1", "k2", "n", "kept"), ["k1", "k2", "n"])
                           .where("nr != kept").select("nr"), "repeated_sets")
    each = known.join(checked_broadcast(repeated, NUMBERS), "nr", "left_anti").select(F.col("id").alias("x"), "n", F.explode("prefix").alias("t"))
    nth = F.row_number().over(Window.partitionBy("t").orderBy("x"))
    # one more than ``common`` are enough to know a frequent member
    index = materialize(each.withColumn("nth", nth).where(F.col("nth") <= common + 1).groupBy("t")
                        .agg(F.collect_list(F.struct("x", "n")).alias("held")).where("size(held) > 1"), "prefix_index")
    frequent = index.where(F.size("held") > common).select("t")
    lowest = F.expr(f"({percent} * n + 99) div 100")
    k_low = 1 + F.floor((100 - percent) * lowest * 35 / 10_000)
    many = each.join(checked_broadcast(frequent), "t").groupBy("x", "n").agg(
        F.count(F.lit(1)).alias("f"), F.sort_array(F.collect_list("t")).alias("ts"))
    many = materialize(many.withColumn("crowded", F.col("f") >= k_low).withColumn(
        "frequent", F.when(F.col("crowded"), F.slice("ts", F.lit(1), (F.col("f") - F.floor(k_low / 2)).cast("int")))).drop("ts"), "frequent_members")

    pairs = (index.where(F.size("held") <= common).select(F.posexplode("held").alias("i", "a"), "held")
             .select("a", F.explode(F.slice("held", F.col("i") + 2, F.size("held"))).alias("b"))
             .where(f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)")
             .groupBy(F.col("a.x").alias("x"), F.col("b.x").alias("y"))
             .agg(F.count(F.lit(1)).alias("both"), F.min(F.least("a.n", "b.n")).alias("least_n")))
    k = 1 + F.floor((100 - percent) * F.col("least_n") * 35 / 10_000)
    of = lambda side: many.select(F.col("x").alias(side), F.col("f").alias(f"{side}_f"), F.col("crowded").alias(f"{side}_crowded"))
    pairs = pairs.join(of("x"), "x", "left").join(of("y"), "y", "left").where(F.col("both") >= F.when(
        F.col("x_crowded") & F.col("y_crowded"), F.ceil(k / 2)).otherwise(k - F.coalesce(F.least(
            F.coalesce("x_f", F.lit(0)), F.coalesce("y_f", F.lit(0))), F.lit(0))))
    pairs = materialize(pairs.select("x", "y"), "candidates")
    crowded = many.where("crowded").select("x", "n", "f", "frequent")
    whole = materialize(_whole_sets(docs, pairs.select(F.col("x").alias("id")).union(pairs.select("y")).union(crowded.select("x")).distinct(),
                                    width), "whole_sets")
    links, near = _family_pairs(crowded, whole, percent)
    checked = _with_sets(pairs.union(near).distinct(), whole).where(_linked(percent)).select("x", "y")
    found = connected_components(links.union(checked), "x", "y")
    component = single.select("k1", "k2", "n", "x", "copies").join(found.withColumnRenamed("node", "x"), "x", "left").select(
        F.col("k1").alias("s1"), F.col("k2").alias("s2"), F.col("n").alias("s"), F.coalesce("component", "x").alias("component"))
    # sets with one row and no link need no row of their own here
    return sets.join(component, (F.col("k1") == F.col("s1")) & (F.col("k2") == F.col("s2")) & (F.col("n") == F.col("s")) & F.col("id").isNotNull(),
                     "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many three-word shingles it has and the smallest document that links of
    90 % similarity reach."""
    found = link_near_copies(table(tables, "documents", spark), width=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def near_copies_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of every group of near copies: the one with the smallest id, or any if none has an id.

    Every row takes part by itself, also if it repeats an id or has none.  Rows without words
    are copies only if they have the same id and text.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = materialize(docs.select(row.alias("row"), F.monotonically_increasing_id().alias("row_key")), "rows")
    texts = rows.select("row_key", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    blank = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES)) == ""
    ids = texts.select("row_key", "doc_id", F.when(blank & F.col("doc_id").isNotNull(), F.struct("doc_id", "text")).alias("same"))
    members = materialize(link_near_copies(texts, "row_key").withColumnRenamed("id", "row_key").join(ids, "row_key").select(
        "row_key", "doc_id", "same", F.when(F.col("same").isNull(), F.col("component")).alias("component")), "copy_groups")
    groups = members.groupBy(F.col("same").alias("g_same"), F.col("component").alias("g_component")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("kept"), F.count(F.lit(1)).alias("size"))
    copies = materialize(members.join(groups.where("size > 1"), F.expr("same <=> g_same AND component <=> g_component"))
                         .where("row_key != kept.row_key").select("row_key"), "copies")
    # the rows themselves are not shuffled, only the numbers of those that go
    return rows.join(checked_broadcast(copies, NUMBERS), "row_key", "left_anti").select("row.*")
