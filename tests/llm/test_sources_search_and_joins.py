"""Source wording, lexical search and the shingle join against plain versions of the same rules, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from qualis.llm import jaccard_join
from qualis.llm.jaccard_join import similar_documents
from qualis.llm.lexical_search import best_documents
from qualis.llm.source_divergence import divergence_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "river Stone été Éclair naïve 3rd lamp ÜBER cloud moss fern coal iron salt wind".split()


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=rng.randint(1, 60))) for _ in range(n - 6)]
    return [*texts, None, "", " \t ", "?! 12", texts[0], texts[0]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, ("en", "fr", None)[i % 3], f"s{i % 4}" if i % 7 else None, "kept out")
            for i, text in enumerate(made_up_texts(120))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")


def expected_divergence(rows, min_docs: int, top: int) -> list[tuple]:
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        holding[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = []
    for lang, source in counts:
        kept = [t for t, n in holding[lang].items() if n >= min_docs]
        siblings = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, usual = shares(siblings[source]), shares(sum(siblings.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = sorted((-sum(apart(own[t], shares(c)[t]) for t in kept), s.encode()) for s, c in siblings.items() if s != source)
        terms = sorted((-apart(own[t], usual[t]), t.encode()) for t in kept if siblings[source][t] and own[t] > usual[t])[:top]
        for part, ranked in (("pair", pairs), ("term", terms)):
            result += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("min_docs", [3, 10, 1000])
def test_divergence_is_exact(documents, min_docs):
    rows = [tuple(r) for r in documents.select("text", "lang", "source").collect()]
    found = divergence_audit(documents.repartition(5), min_docs, top_terms=4)
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, min_docs, 4)


def expected_matches(docs, items, n: int) -> list[tuple]:
    terms = lambda text: Counter(t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    held = [(i, c) for i, text in docs if (c := terms(text))]
    length, holding = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scores = []
        for i, c in held:
            norm = 75 + 25 * c.total() * len(held) // length
            score = sum(times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t, times in terms(text).items() if c[t])
            scores += [(-score, i)] if score else []
        result += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:n])]
    return sorted(result)


def test_search_ranks_all_documents(spark, documents, monkeypatch):
    items = [(7, "river RIVER lamp"), (8, "ÜBER 3rd unseen"), (9, None), (10, "?"), (11, "salt wind")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_matches([tuple(r) for r in documents.select("doc_id", "text").collect()], items, 5)
    assert sorted(map(tuple, best_documents(documents.repartition(6), table, 5).collect())) == expected
    monkeypatch.setattr("qualis.llm.lexical_search.BLOCK_POSTINGS", 2)  # several blocks of items
    assert sorted(map(tuple, best_documents(documents, table, 5).collect())) == expected


def expected_classes(docs, words: int, percent: int) -> list[tuple]:
    sets = []
    for i, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        width = min(words, len(found))
        sets.append((i, {tuple(found[j:j + width]) for j in range(len(found) - width + 1)} if found else set()))
    least = {i: i for i, _ in sets}
    for _ in sets:  # spreads the smallest id until nothing changes
        before = dict(least)
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = min(least[i], least[j])
        if least == before:
            break
    return sorted((i, len(s), least[i]) for i, s in sets)


def edited_copies(seed: int) -> list[tuple[int, str | None]]:
    """Made-up originals, each with copies that have some words replaced, plus odd texts."""
    rng, texts = random.Random(seed), made_up_texts(12, seed)
    for _ in range(6):
        original = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 25)):
            copy = list(original)
            for _ in range(rng.randint(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10)}"
            texts.append(" ".join(copy[:len(copy) - rng.randint(0, 3)]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,percent,counters", [(1, 85, 1 << 20), (2, 85, 1), (3, 60, 1 << 16), (4, 95, 64)])
def test_shingle_join_finds_every_link(spark, seed, percent, counters):
    docs = edited_copies(seed)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, similar_documents(table, 4, percent, counters).collect())) == expected_classes(docs, 4, percent)


def test_shingles_keep_short_texts_apart():
    import pyarrow as pa
    sizes = [len(s) for s in jaccard_join.shingle_sets(pa.array(["a b c d e", "a b", "", "a a a a a a", "A"]), 4)]
    assert sizes == [2, 1, 0, 1, 1]


def test_empty_tables(spark, documents):
    none, no_items = documents.limit(0), spark.createDataFrame([], "item_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert divergence_audit(none).count() == 0
    assert similar_documents(none).count() == 0
    assert best_documents(none, items).count() == 0
    assert best_documents(documents, no_items).count() == 0


def test_shingles_of_a_large_batch_are_cut_in_portions(monkeypatch):
    import pyarrow as pa
    texts = [t for t in made_up_texts(200, seed=5) if t is not None]
    whole = [s.tolist() for s in jaccard_join.shingle_sets(pa.array(texts), 4)]
    split, sizes = jaccard_join.split_terms, []

    def measured(part, term_bytes):
        sizes.append((sum(len(t.encode()) for t in part.to_pylist()), len(part)))
        return split(part, term_bytes)

    monkeypatch.setattr(jaccard_join, "split_terms", measured)
    monkeypatch.setattr(jaccard_join, "_TEXT_BYTES", 300)
    assert [s.tolist() for s in jaccard_join.shingle_sets(pa.array(["left out", *texts])[1:], 4)] == whole
    assert sum(n for _, n in sizes) == len(texts) and all(size <= 300 or n == 1 for size, n in sizes)
