import random
import re

import duckdb

import corpus_pipeline
from paddock.llm import benchmarks, lines, near_copies, passages, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_shared_lines_match_sql(spark, medium):
    got = sorted(map(tuple, lines.shared_line_report(spark, medium).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{medium}/documents.parquet'")
    assert got == sorted(con.execute(lines.SHARED_LINES_SQL).fetchall())


def test_shared_lines_of_odd_rows(table):
    rows = [(i, f"own {i}\n  SHARED line \nend {i}") for i in range(3)] + [(3, None), (4, ""), (None, "shared LINE"), (5, "\n\n"), (5, "\n\n")]
    got = rows_of(lines.drop_shared_lines(table(rows), 3), "document.doc_id", "kept_text", "n_lines", "n_dropped")
    want = [(i, f"own {i}\nend {i}", 3, 1) for i in range(3)] + [(3, "", 1, 0), (4, "", 1, 0), (None, "", 1, 1), (5, "\n\n", 3, 0), (5, "\n\n", 3, 0)]
    assert got == sorted(want, key=repr)


def test_failing_lines_are_removed_from_the_text(table):
    body = "This line is long enough to stay.\n\nSo is this one, with an é in it."
    rows = [(1, f"Home | About | News\n{body}\nThis site uses cookies to serve you better."), (2, body), (3, "Home | About"), (4, ""), (5, None), (6, f"{body}\nMenu\nA last line that stays.\n")]
    got = rows_of(quality.judge_documents(table(rows)), "document.doc_id", "kept_text")
    assert got == [(1, body), (2, body), (3, ""), (4, ""), (5, ""), (6, f"{body}\nA last line that stays.\n")]


def removed_by_brute_force(rows, width):
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    out = []
    for i, w in split:
        earlier = {tuple(v[a:a + width]) for j, v in split if i is not None and j is not None and j < i for a in range(len(v) - width + 1)}
        gone = [False] * len(w)
        for a in range(len(w) - width + 1):
            if tuple(w[a:a + width]) in earlier:
                gone[a:a + width] = [True] * width
        out.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=repr)


def test_repeated_passages_match_brute_force(table):
    shared, copy = prose(1, 70), prose(2, 200)
    rows = [(i, f"{prose(10 + i, 40)} {shared}\t{prose(30 + i, 60)}") for i in range(6)]
    rows += [(20, copy), (21, copy), (21, copy), (22, copy.replace(" ", "\n", 9)), (23, " ".join(copy.split()[3:120])), (24, "a " * 300), (19, "a " * 90)]
    rows += [(30, None), (31, ""), (32, "short text"), (None, copy)]
    got = rows_of(passages.drop_repeated_passages(table(rows)), "document.doc_id", "n_words", "n_removed", "kept_text")
    assert got == removed_by_brute_force(rows, 50)


def test_passages_of_an_empty_table(table):
    assert passages.drop_repeated_passages(table([])).count() == 0


def groups_by_brute_force(rows, width, percent):
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[a:a + width]) for a in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    name = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    name[i] = name[j] = min(name[i], name[j])
    return sorted((i, len(sets[i]), name[i]) for i in sets)


def test_runs_of_windows_are_shuffled_twice_at_most(table, monkeypatch):
    plans, store = [], passages.stored
    monkeypatch.setattr(passages, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    rows = [(1, prose(1, 80)), (2, f"{prose(1, 80)} {prose(2, 60)}"), (3, prose(3, 80))]
    assert rows_of(passages.drop_repeated_passages(table(rows)), "document.doc_id", "n_removed") == [(1, 0), (2, 80), (3, 0)]
    # once to count representatives, once to join the runs with those that recur, whose counts are shuffled too
    assert plans[1].count("Exchange hashpartitioning") <= 3


def test_near_copies_match_brute_force(table):
    rng, rows = random.Random(5), []
    for group in range(4):
        base = prose(group, 120).split()
        for copy in range(12):
            own = list(base)
            for _ in range(copy):
                own[rng.randrange(len(own))] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(own)))
    rows += [(100, ""), (101, None), (102, "one"), (103, "ONE"), (104, "a b"), (105, "b a")]
    got = rows_of(near_copies.group_near_copies(table(rows)), "document.doc_id", "n_shingles", "component_id")
    assert sorted(got) == groups_by_brute_force(rows, 2, 80)


def test_near_copies_of_rows_without_words_or_ids(table):
    got = rows_of(near_copies.group_near_copies(table([(1, None), (2, " "), (None, "a b c"), (3, "a b c")])), "document.doc_id", "component_id")
    assert got == [(1, 1), (2, 2), (3, 3), (None, None)]


def test_one_copy_stays_of_rows_loaded_twice(spark, table):
    text, other = prose(1, 60), prose(2, 60)
    rows = [(1, text), (1, text), (2, text), (3, other), (3, prose(3, 60)), (4, ""), (4, ""), (None, text), (None, text)]
    got = rows_of(corpus_pipeline.keep_one_copy(spark, table(rows), ""), "doc_id", "text")
    assert got == sorted([(1, text), *rows[3:]], key=repr)


def test_near_copies_of_an_empty_table(table):
    assert near_copies.group_near_copies(table([])).count() == 0
    assert near_copies.without_near_copies(table([])).count() == 0


def test_leaks_are_found_and_clean_texts_are_not(spark, table):
    items = [(k, prose(100 + k, 14 + 9 * k)) for k in range(5)] + [(9, "too short"), (10, None)]
    rows = [(k, f"{prose(k, 33)} {t}. {prose(50 + k, 20)}") for k, t in items[:5]] + [(20, prose(77, 400)), (21, None), (22, ""), (None, items[4][1].upper())]
    near = items[4][1].split()
    rows.append((23, " ".join(["other", "words"] + near[2:])))
    found = benchmarks.find_leaks(table(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(found, "doc_id", "item_id") == sorted([(k, k) for k in range(5)] + [(23, 4), (None, 4)], key=repr)
