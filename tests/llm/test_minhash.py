"""Near-duplicate groups by shingles against a comparison of all pairs."""

import random
import re

import pytest

from fleetlake.llm import minhash
from fleetlake.llm.minhash import near_duplicate_sets
from fleetlake.llm.star_components import star_components


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \t", "One two", "one  TWO", "one two three", "a b c d", "a b c d a b c d"]
    for size in (40, 100, 300):
        for _ in range(12):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for changes in (1, size // 50, size // 30, size // 15):  # some just above the bound, some below
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy))
    hub = rng.choices(words, k=120)
    for i in range(0, 110, 2):  # near copies of one text that are less alike among each other
        texts.append(" ".join(hub[:i] + [f"x{i}", f"y{i}"] + hub[i + 2:]))
    texts += [" ".join(rng.choices(words, k=40)) + " " + passage for _ in range(60)] + [" ".join(hub)] * 4
    return texts + ["long " + " ".join(rng.choices(words, k=30_000))]


def expected_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group |= {k: low for k, v in group.items() if v == high}
    return {k: (len(sets[k]), group[k]) for k in texts}


@pytest.mark.parametrize("block", [(4096, 2_000_000), (16, 3000)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block[0])
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block[1])
    texts = made_up_texts()
    order = random.Random(9).sample(range(len(texts)), len(texts))
    texts = {k: texts[i] for k, i in enumerate(order)}
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, set_id string, minima int").repartition(5)
    found = {r.doc_id: r for r in near_duplicate_sets(docs, words=4).collect()}
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == expected_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_rows_without_a_key_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (4, text + " more"), (4, text + " more"), (None, "apart from all others"), (None, None)], "doc_id long, text string")
    found = near_duplicate_sets(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, False), (0, 0, False), (0, 4, False), (4, 4, True), (4, 4, True)]
    assert near_duplicate_sets(docs.limit(0)).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    found = {r.node: r.root for r in star_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
