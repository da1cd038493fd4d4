"""Judge URLs by rules and by a list of hosts, without joining pages with either.

Lists are looked up in cascades of Bloom filters.  The first filter of a cascade holds the listed
keys.  It also lets some other keys through, and since all keys of the corpus are known, so are
those: the second filter holds them.  The third one holds the listed keys that the second lets
through, and so on, until a filter lets nothing wrong through.  A key of the corpus is then listed or
not by where it drops out, without error.

Filters take a byte or two a listed key, whatever the number of pages, and go with the plan to every
task, so pages are judged where they are read and nothing is shuffled.  A list over ``PART_KEYS`` keys
is dealt into several cascades.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import ascii_lower, materialize, table

PART_KEYS = 1_000_000
SMALL = 1_000
# Rules that always hold, each for a host with its subdomains and the start of a path; the longest wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Words on pages that nobody wants to learn from; a host is listed if a share of its pages have one.
TERMS = ("adult", "ads", "bets", "casino", "pills", "spam")


@dataclass(frozen=True)
class _Level:
    """One Bloom filter: its bits, 64 to a number, as text that the optimizer turns into an array once."""

    seed: int
    hashes: int
    size: int
    words: str

    def passes(self, key: Column) -> Column:
        bits = F.split(F.lit(self.words), ",").cast("array<bigint>")
        at = lambda i: F.pmod(F.xxhash64(F.lit(self.seed), i, key), F.lit(self.size))
        return F.forall(F.sequence(F.lit(1), F.lit(self.hashes)), lambda i: F.getbit(
            F.get(bits, F.floor(at(i) / 64).cast("int")), (at(i) % 64).cast("int")) == 1)


def _level(keys: DataFrame, n: int, others: int, seed: int) -> _Level:
    """A filter of ``n`` keys that ``others`` keys will be held against; a small later one is made to be the last."""
    wrong = 1 / (16 * others + 1) if seed and n <= SMALL else min(0.5, 0.7 * n / max(1, others))
    hashes = max(1, round(-math.log2(wrong)))
    size = 64 * math.ceil(max(1, n) * hashes / math.log(2) / 64)
    bit = F.explode(F.transform(F.sequence(F.lit(1), F.lit(hashes)), lambda i: F.pmod(F.xxhash64(F.lit(seed), i, "key"), F.lit(size))))
    found = keys.select(bit.alias("b")).groupBy(F.floor(F.col("b") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("b") % 64).cast("int"))).alias("bits")).collect()
    words = [0] * (size // 64)
    for row in found:
        words[row["word"]] = row["bits"]
    return _Level(seed, hashes, size, ",".join(map(str, words)))


@dataclass(frozen=True)
class KeyFilter:
    """Exact membership of a list for all keys of a corpus."""

    parts: list[list[_Level]]

    def has(self, key: Column) -> Column:
        """Whether ``key``, which must be one of the corpus, is listed."""
        def listed(levels: list[_Level], i: int) -> Column:
            inner = listed(levels, i + 1) if i + 1 < len(levels) else F.lit(i % 2 == 0)
            return F.when(levels[i].passes(key), inner).otherwise(F.lit(i % 2 == 1))

        found = F.lit(False)
        for number, levels in enumerate(self.parts):
            if levels:
                mine = F.lit(True) if len(self.parts) == 1 else F.pmod(F.xxhash64(key), F.lit(len(self.parts))) == number
                found = found | (mine & listed(levels, 0))
        return found


def build_filter(corpus: DataFrame, listed: DataFrame, part_keys: int = PART_KEYS) -> KeyFilter:
    """The filter of the ``key`` column of ``listed``, exact for the ``key`` column of ``corpus``.

    Keys may repeat; null keys are ignored.  Listed keys that the corpus lacks take no room.
    """
    both = corpus.select("key", F.lit(False).alias("listed")).union(listed.select("key", F.lit(True)))
    known = both.where("key IS NOT NULL").groupBy("key").agg(F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("here"))
    known = materialize(known.where("here").select("key", "listed"), "url_keys")
    n_parts = max(1, -(-known.where("listed").count() // part_keys))
    parts = []
    for number in range(n_parts):
        part = known.where(F.pmod(F.xxhash64("key"), F.lit(n_parts)) == number)
        held, against, levels = part.where("listed"), part.where("NOT listed"), []
        n, others = held.count(), against.count()
        while n:
            levels.append(_level(held, n, others, len(levels)))
            held, against = against.where(levels[-1].passes(F.col("key"))), held
            n, others = held.count(), n
        parts.append(levels)
    return KeyFilter(parts)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for null or without ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """All keys that fit a URL: its host and parent domains, up to ``labels`` names, with starts of its path."""
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda i: F.array_join(F.slice(names, -i, i), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def unwanted_hosts(pages: DataFrame, terms: tuple[str, ...] = TERMS, share: float = 0.5) -> DataFrame:
    """``key``: the hosts that have one of ``terms`` as a word on ``share`` of their pages or more."""
    host, _ = host_and_path(F.col("url"))
    bad = F.coalesce(F.col("html").rlike(rf"(?i)\b({'|'.join(terms)})\b"), F.lit(False))
    return pages.select(host.alias("key"), bad.alias("bad")).where("key != ''").groupBy("key").agg(
        F.avg(F.col("bad").cast("int")).alias("share")).where(F.col("share") >= share).select("key")


def judge_urls(urls: DataFrame, rules: dict[str, str], listed: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the longest fitting ``rule`` or null, and the ``verdict``.

    ``rules`` maps a host with the start of a path to allow or block.  Where none fits, a URL is blocked
    if ``listed`` has its host or a parent domain of it as ``key``.  Input columns of these names are replaced.
    """
    spark = urls.sparkSession
    cut = {rule: rule.index("/") for rule in rules}
    host, path = host_and_path(F.col(url_col))
    ruled = _keys(F.col("host"), F.col("path"), max([1, *(r[:i].count(".") + 1 for r, i in cut.items())]), sorted({len(r) - i for r, i in cut.items()}))
    listed = materialize(listed.select("key"), "listed_hosts")
    depth = listed.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 1
    domains = _keys(F.col("host"), F.lit(""), depth, [0])
    seen = materialize(urls.select(host.alias("host"), path.alias("path")).distinct(), "url_parts")
    of = lambda keys: seen.select(F.explode(keys).alias("key"))
    names = lambda verdict: spark.range(1).select(F.explode(F.array(*[F.lit(r) for r, v in rules.items() if v == verdict])).alias("key"))
    allow, block = (build_filter(of(ruled), names(v)) for v in ("allow", "block"))
    unwanted = build_filter(of(domains), listed)

    longest = lambda which: F.array_max(F.transform(F.filter(ruled, which.has), lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))
    out = urls.withColumns({"host": host, "path": path}).withColumns({"_allow": longest(allow), "_block": longest(block)})
    rule = F.greatest("_allow", "_block")["rule"]
    verdict = (F.when(rule.isNull(), F.when(F.exists(domains, unwanted.has), "block").otherwise("allow"))
               .when(rule == F.col("_allow.rule"), "allow").otherwise("block"))
    return out.withColumns({"rule": rule, "verdict": verdict}).drop("_allow", "_block")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL, judged by the standing rules and the hosts that the pages themselves give away."""
    pages = table(tables, "pages", spark)
    return judge_urls(pages.select("page_id", "url"), RULES, unwanted_hosts(pages)).drop("url")
