import random
from itertools import combinations

import numpy as np

from stayscope.llm import near_duplicates
from stayscope.llm.components import connected_components


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random texts with exact copies, near copies of many degrees, and odd rows."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.choice([3, 6, 20, 80, 300]))]
        rows.append((len(rows), " ".join(base)))
        for _ in range(draw.randint(0, 12)):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(copy) // 20)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), draw.choice([" ", "\n"]).join(copy).upper()))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "ONE "), (1005, "one two"), (None, "one")]
    return rows


def exact_groups(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets if doc_id is not None}
    changed = True
    links = [(a, b) for a, b in combinations(group, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= (group[a], group[b]) != (least, least)
            group[a] = group[b] = least
    return {doc_id: (len(sets[doc_id]), component) for doc_id, component in group.items()}


def test_groups_equal_exact_search(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    expected = exact_groups(rows)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == expected[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)
    # Groups dealt into many blocks give the same result.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)
    again = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "a b c"), (3, "x")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((row.doc_id, row.component_id, row.kept) for row in found) == [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True)]
    assert sorted(row.doc_id for row in near_duplicates.drop_near_duplicates(docs).collect()) == [1, 3]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketch_estimates_similarity():
    draw = np.random.default_rng(4)
    for size in (40, 400, 4000):
        common = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        one = np.unique(np.concatenate([common, draw.integers(0, 1 << 63, size // 4, dtype=np.uint64)]))
        agree = (near_duplicates.sketch(one) == near_duplicates.sketch(np.unique(common))).mean()
        assert abs(agree - 0.8) < 0.15


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1300)]
    edges = spark.createDataFrame([*path, *star, (5, 5), (1299, 3), (3, 1299)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, 7, *range(1000, 1300)]}}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_copies_are_compared_with_their_leader_only(monkeypatch):
    """A made-up group of near copies, each with a few shingles of its own, and two others."""
    draw = np.random.default_rng(5)
    common = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, draw.integers(0, 1 << 63, 15, dtype=np.uint64)])) for _ in range(300)]
    sets += [draw.integers(0, 1 << 63, 50, dtype=np.uint64), common[:100].copy()]
    for found in sets[-2:]:
        found.sort()
    checks, similar = [], near_duplicates.similar
    monkeypatch.setattr(near_duplicates, "similar", lambda *given: checks.append(1) or similar(*given))
    links, left = near_duplicates.Members(list(range(302)), sets).links_within(0)
    assert len(links) == 299 and left == [300, 301] and len(checks) < 350


def test_what_is_left_meets_each_block_once(spark, monkeypatch):
    """Made-up near copies in many blocks, with a few documents that resemble the copies but not their hub."""
    draw = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for doc_id in range(1, 81):
        copy = list(base)
        # Changes lie close together, more of them in every eighth text.
        at, n = (0, 30) if doc_id % 8 == 0 else (draw.randrange(15), 20)
        copy[at:at + n] = [f"x{doc_id % 8}-{i}" if doc_id % 8 == 0 else f"y{i + at}" for i in range(n)]
        rows.append((doc_id, " ".join(copy)))
    rows += [(1000 + i, " ".join(f"z{i}-{j}" for j in range(100))) for i in range(50)]
    stored, materialize = {}, near_duplicates.materialize

    def watched(df, name="table"):
        table = materialize(df, name)
        stored.setdefault(name, []).append(table)
        return table

    monkeypatch.setattr(near_duplicates, "materialize", watched)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == exact_groups(rows)
    assert stored["compared-texts"][0].where("doc_id >= 1000").isEmpty()
