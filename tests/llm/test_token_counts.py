"""Token counts of prefixes against the sentencepiece library.  All texts are made up for the tests."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from urbanlens.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, counts string, n_bytes int"


def test_every_prefix_counts_as_the_library_does():
    library, counter = sentencepiece.SentencePieceProcessor(model_file=FILE), token_counts.PrefixCounter(FILE)
    rng = random.Random(1)
    texts = [" " * k + "word" for k in range(30)] + ["a" * 150, "=" * 90, "\t\n" * 20, "▁ ▁", "<s>x</s><unk>", ""]
    texts += ["".join(rng.choices("abcdeinorst  \n'.1é梦😀ק\0", k=40)) for _ in range(400)]
    texts += [" ".join(rng.choices(("there", "Nothing", "international", "re-use", "été", "3.14"), k=9)) for _ in range(50)]
    for text in texts:
        assert counter.counts(text).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_stored_counts_answer_budget_questions(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    texts = [None, "", "A short text.", "one two three four five six seven", "ab" * 50_000, "A short text."]
    ids = [2**60 + 1, None, 3, 4, 5, 3]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], SCHEMA)
    counts = token_counts.prefix_counts(spark, docs, FILE)
    rows = counts.select("doc_id", "n_bytes", token_counts.tokens_of("counts").alias("all"),
                         token_counts.tokens_of("counts", 9).alias("nine"),
                         token_counts.longest_prefix("counts", 4).alias("fits")).collect()
    want = []
    for doc_id, text in zip(ids, texts):
        text = text or ""
        tokens = [len(library.encode(text[:i])) for i in range(min(len(text), 60) + 1)]
        want.append((doc_id, len(text.encode()), len(library.encode(text)), len(library.encode(text[:9])),
                     max(i for i, n in enumerate(tokens) if n <= 4)))
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_counts.prefix_counts(spark, docs, FILE).where(F.size("counts") > 0).count() == 0
