"""Spelling variants against comparing all words."""

import random
from collections import Counter

from blotter.llm.spelling import Acceptor, OneEdit, count_words, letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def by_comparing_all(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= 5 * counts[word]:
                form[word] = best
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return out


def made_words(seed: int, letters: str, count: int, lengths: range) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.choice(lengths))): rng.choice((5, 6, 30, 40, 200, 1500)) for _ in range(count)}


def test_composition_accepts_the_near_pairs():
    words = list(made_words(1, "ab", 300, range(0, 9))) + ["été", "état", "x" * 3000, "x" * 3001]
    found = [tuple(sorted(x)) for x in OneEdit(Acceptor(words)).pairs()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in set(words) for b in set(words) if a < b and one_edit(a, b)}
    assert list(OneEdit(Acceptor([])).pairs()) == []


def test_acceptor_keeps_equal_endings_once():
    assert len(Acceptor(["walking", "talking", "walked", "talked"]).arcs) == 9


def test_variants_equal_all_comparisons(spark):
    counts = made_words(2, "abé", 700, range(6, 10)) | {"abab" + "b" * 400: 5, "abab" + "b" * 401: 900}
    words = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()], "word string, n long, form string")
    for part_words in (50_000, 7):  # the small size splits the groups
        assert {tuple(x) for x in spelling_variants(words, part_words=part_words).collect()} == by_comparing_all(counts)
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Grande GRANDE grande-grande", "École5grande écoles", None, "", "d×ddddd " * 5, "petit " * 9, "longest" * 40_000 + " grande"]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(texts + texts[3:5])], "n int, text string")
    assert dict(count_words(docs).collect()) == {"grande": 6, "d×ddddd": 10}
    assert count_words(docs.limit(0)).count() == 0
    assert Counter(letter_runs("Naïve İx O'B")) == Counter(["naïve", "x", "o", "b"])
