"""Fill-in-the-middle examples against a plain scan of every text.  All texts are made up for the tests."""

import random
import re

from urbanlens.llm import fill_middle

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")


def made_up_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeXYZé", k=rng.randint(1, 9))) for _ in range(200)]
    passage = " ".join(rng.choices(words, k=300))
    return ["", "a", "?", "abc" * 20_000, "é😀" * 300, "a\n" * 999, passage, "x" + passage, passage + passage,
            *(" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60))]


def test_units_are_found_from_chunks():
    finder = fill_middle.UnitFinder()
    for text in made_up_texts():
        starts = [m.start() for m in UNITS.finditer(text)] + [len(text)]
        n = len(starts) - 1
        for wanted in ([0, n], [n // 2, n // 2], [n // 3, max(0, n - 1)]):
            assert finder.find(text, lambda total: wanted) == (n, [starts[k] for k in wanted])
    passage = made_up_texts()[6]
    assert "".join(finder.chunks(passage)) == passage
    assert len(set(finder.chunks("ab! " * 5000 + passage)) & set(finder.chunks("other text " + passage))) > 2


def test_examples_restore_their_texts(spark):
    texts = [None, "has a <P> already", *made_up_texts()]
    ids = [None if i % 9 == 5 else 2**60 + i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, "x" * len(texts))), "doc_id long, text string, form string")
    made = fill_middle.fill_middle(docs)
    rows = made.select("*", fill_middle.restored("output", "form").alias("restored")).collect()
    assert sorted((str(r["doc_id"]), r["restored"]) for r in rows) == sorted((str(i), t or "") for i, t in zip(ids, texts))
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        if r["form"] != "plain":
            middle = r["output"].rsplit("<M>", 1)[1]
            assert len(middle) == r["middle_chars"] and r["restored"][r["prefix_chars"]:].startswith(middle)
            assert len(UNITS.findall(r["restored"])) == r["n"]
        else:
            assert r["output"] == r["restored"] and r["prefix_chars"] is None
    assert fill_middle.fill_middle(docs.limit(0)).count() == 0
