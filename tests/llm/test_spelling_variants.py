import random
import zlib
from collections import Counter

from hackney.llm.spelling_variants import LONG, group_variants, spelling_variants, word_counts


def _near(words):
    """All pairs at one edit, by trying every edit that removes or masks a character."""
    near, masked = {w: set() for w in words}, {}
    for w in words:
        for i in range(len(w)):
            masked.setdefault((w[:i], w[i + 1:]), set()).add(w)
            if (shorter := w[:i] + w[i + 1:]) in near:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in masked.values():
        for w in group:
            near[w] |= group - {w}
    return near


def _expected(n, times=10):
    near, form = _near(n), {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= times * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def _groups(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return [tuple(r) for r in group_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()]


def test_variants_equal_all_edits(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(400):
        # few letters and repeated ones, so that many words are near in several ways
        w = "".join(rng.choice("aabéz") for _ in range(rng.randint(5, 9)))
        counts[w] = rng.choice([2, 2, 3, 20, 30, 300, 4_000])
    for size in (LONG - 1, LONG, LONG + 1, 300, 3_000):
        counts["ab" * (size // 2) + "c" * (size % 2)] = 50
        counts["ab" * (size // 2) + "d" * (size % 2)] = 2
        counts["b" + "ab" * (size // 2) + "c" * (size % 2)] = 3
    got = _groups(spark, counts)
    assert len(got) == len(counts) and set(got) == _expected(counts)


def test_chain_of_forms_leads_to_one_root(spark):
    chain = {"aaaaaaa" + "b" * i: 2 * 10**i for i in range(9)}
    got = {r[0]: r[2] for r in _groups(spark, chain)}
    assert set(got.values()) == {"aaaaaaabbbbbbbb"}


def test_empty_table(spark):
    assert _groups(spark, {}) == []


def test_words_of_texts(spark, tmp_path):
    texts = {1: "Station STATION stations; stätiön stat1on", 2: "station " * 9 + "×station÷ Éclairs éclairs", 3: None, 4: "", 5: "x" * 20_000, 6: "x" * 20_000, 7: "Éclairs",
             None: "station"}
    expected = Counter()
    for i, run in [(1, w) for w in ("station", "station", "stations", "stätiön")] + [(2, "station")] * 9 + [
            (2, "×station÷"), (2, "Éclairs"), (2, "éclairs"), (5, "x" * 20_000), (6, "x" * 20_000), (7, "Éclairs"), ("", "station")]:
        h = zlib.crc32(f"{i}:{run}".encode())
        expected[run[: h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, word int")
    assert {tuple(r) for r in word_counts(docs).collect()} == {(w, n) for w, n in expected.items() if n > 1 and len(w) > 6}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert spelling_variants(spark, str(tmp_path)).columns == ["word", "form", "root", "n", "n_near", "form_n"]
