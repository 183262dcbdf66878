import random
from collections import Counter

from paddock.llm import spellings

COUNTS = "word string, n long"


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def groups_by_brute_force(counts, ratio=5):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted(((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=repr)


def test_groups_match_brute_force(spark):
    """Invented words with edits of edits, accents, ties, repeated letters and very long words."""
    rng, counts = random.Random(3), Counter()
    letters = "aabcdeéÀßz"
    for k in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([6, 7, 9, 70])))
        n = 20000
        while n >= 2:
            counts[word] += n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
            n //= rng.choice([1, 2, 5, 7])
            if n and rng.random() < 0.05:
                break
    counts |= {"aaaaaa": 50, "aaaaaaa": 50, "aaaaaaaa": 250, "short": 900, "seldom": 4}
    got = spellings.group_spellings(spark.createDataFrame(list(counts.items()), COUNTS))
    want = groups_by_brute_force(counts)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert any(r[1] != r[2] for r in want if r[1])


def test_chains_lead_to_the_last_form(spark):
    chain = [("abcdefghijkl"[:12 - k], 10 ** (k + 1)) for k in range(7)]
    got = {r.word: (r.form, r.root) for r in spellings.group_spellings(spark.createDataFrame(chain, COUNTS)).collect()}
    assert got == {w: (chain[k + 1][0] if k < 6 else None, "abcdef") for k, (w, _) in enumerate(chain)}


def test_word_counts_of_odd_texts(table):
    long = "Straße " * 50000
    rows = [(1, "Été, été ÉTÉ x×y don't"), (1, "Été, été ÉTÉ x×y don't"), (2, None), (3, ""), (None, "123 _ 漢字 don"), (4, long)]
    got = dict(map(tuple, spellings.word_counts(table(rows)).collect()))
    assert got == {"Été": 2, "été": 2, "ÉtÉ": 2, "x×y": 2, "don": 3, "t": 2, "straße": 50000}


def test_no_words(spark, table):
    assert spellings.group_spellings(spellings.word_counts(table([]))).count() == 0
    assert spellings.group_spellings(spark.createDataFrame([], COUNTS)).count() == 0
