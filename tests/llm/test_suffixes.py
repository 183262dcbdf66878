import random

import numpy as np

from paddock.llm import suffixes

LETTERS = "abcdefgh é\n"


def noise(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice(LETTERS) for _ in range(n))


def left_by_brute_force(rows, width):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for s in range(len(b) - width + 1 if i is not None else 0):
            first[b[s:s + width]] = min(first.get(b[s:s + width], (i, s)), (i, s))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = [False] * len(b)
        for s in range(len(b) - width + 1 if i is not None else 0):
            if first[b[s:s + width]] < (i, s):
                gone[s:s + width] = [True] * width
        out.append((i, len(b), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in df.select("document.doc_id", "n_bytes", "n_removed", "removed", "kept").collect()), key=repr)


def odd_rows():
    """Made-up texts: shared passages with other neighbours, edits, copies, periodic texts, repeats within a text, odd rows."""
    shared, copy, rng = noise(1, 260), noise(2, 900), random.Random(9)
    rows = [(i, noise(10 + i, rng.randrange(90)) + shared[rng.randrange(60):] + noise(50 + i, 70)) for i in range(40)]
    rows += [(100 + i, copy[:k] + "#" + copy[k + i % 2:]) for i, k in enumerate(range(40, 900, 97))] + [(i, copy) for i in (99, 130, 131, 131)]
    rows += [(200, "ab" * 400), (201, "ab" * 60 + "a"), (202, "a" * 99), (203, "a" * 100), (204, "a" * 101), (205, shared * 3), (131, shared + copy)]
    return rows + [(206, None), (207, ""), (None, copy), (None, None), (0, noise(3, 100)), (208, noise(3, 100)), (-5, copy[100:300]), (300, noise(4, 90000)), (301, noise(4, 90000)[40000:])]


def test_repeated_strings_match_brute_force(table):
    rows = odd_rows()
    assert result(suffixes.drop_repeated_strings(table(rows))) == left_by_brute_force(rows, 100)


def test_periodic_texts_that_no_other_document_shares(table):
    rows = [(1, noise(1, 50) + "a phrase, again and again; " * 30), (2, noise(2, 61) * 2 + noise(2, 61)), (3, "x" * 300 + noise(3, 20))]
    assert result(suffixes.drop_repeated_strings(table(rows))) == left_by_brute_force(rows, 100)


def test_groups_dealt_to_several_tasks(table, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 2)
    rows = odd_rows()[:60]
    assert result(suffixes.drop_repeated_strings(table(rows))) == left_by_brute_force(rows, 100)


def test_short_strings(table):
    rows = [(k, noise(k, 40) + "shared words here" + noise(90 + k, 30)) for k in range(20)]
    assert result(suffixes.drop_repeated_strings(table(rows), 9)) == left_by_brute_force(rows, 9)


def test_suffix_order_matches_sorted_bytes():
    data = np.frombuffer((noise(7, 300) + "ab" * 200 + noise(7, 300)).encode(), np.uint8)
    at = np.arange(len(data) - 99)
    group = at % 3
    order = suffixes.Suffixes(data, at, 100).order(group)
    strings = [(group[k], data[k:k + 100].tobytes()) for k in order]
    assert strings == sorted(strings) and sorted(order) == list(at)


def test_no_documents(table):
    assert suffixes.drop_repeated_strings(table([])).count() == 0
