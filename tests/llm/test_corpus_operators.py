"""Corpus operators against brute force, exact round trips and defined results for odd rows.

All texts are made up for the tests.
"""

import collections
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from urbanlens.llm import byte_pairs, exact_dedup, neighbours, packing, quality, repeats, sharding, simhash, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, fingerprint int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", None if t is None else len(t), "x", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    return [None, "", "  \n", "é́ 😀 ﬁ", "ab" * 30_000, *prose, prose[0], prose[0], prose[3] + " end",
            prose[5] + " " + passage + " x", passage + " " + prose[6], "a " * 500]


def test_exact_copies(spark, texts):
    def weak(text):
        return F.length(text).cast("string")  # texts of one length collide, so full bytes must decide

    want = collections.defaultdict(list)
    for i, t in enumerate(texts):
        want[t or ""].append(i)
    for digest in (exact_dedup.digest_of, weak):
        got = exact_dedup.find_copies(spark, documents(spark, texts), digest=digest, files_per_batch=3).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == {
            i: (max(g), len(g), i == max(g)) for g in want.values() for i in g}


def test_byte_pairs_round_trip_and_match(spark, texts):
    path = tokenizer("byte_bpe_50k.tiktoken")
    codec = byte_pairs.BytePairCodec.from_file(path)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choices("ab 'sé\n\t1!.", k=50)) for _ in range(500)]
    for text in [t or "" for t in texts] + odd:
        assert codec.encode(text) == other.encode_ordinary(text)
    for r in byte_pairs.encode_documents(spark, documents(spark, texts), path).collect():
        assert bytes(r["decoded"]).decode() == (texts[r["doc_id"]] or "")


def test_simhash_groups(spark, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark, documents(spark, texts)).collect()}
    marks = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    assert marks[0] == marks[1] == marks[2] == 0
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    marks = np.unique(np.concatenate([base ^ np.uint64(1 << k) ^ np.uint64(1 << (k * 7 % 64)) for k in range(12)] + [base]))
    found = {(a, b) for x, y in simhash.node_links(marks, 0, 2) for a, b in zip(x.tolist(), y.tolist())}
    assert found == {(i, j) for i in range(len(marks)) for j in range(i + 1, len(marks))
                     if (int(marks[i]) ^ int(marks[j])).bit_count() <= 2}


@pytest.mark.parametrize("crowded", [2_000, 20])
def test_simhash_links_connect_all_near_marks(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)  # 20: nodes are cut further
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    marks = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(30)}
    marks = sorted(marks)
    near = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    place = {m: i for i, m in enumerate(signed)}
    table = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    got = [(place[r["a"]], place[r["b"]]) for r in simhash.near_links(spark, table, 2).collect()]
    assert all((marks[i] ^ marks[j]).bit_count() <= 2 for i, j in got)

    def groups(links):
        root = list(range(len(marks)))
        for i, j in links:
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
        return root

    assert groups(got) == groups(near)


@pytest.mark.parametrize("entries_per_task", [20_000, 2])
def test_repeats_equal_brute_force(spark, texts, entries_per_task):
    data = [(t or "").encode()[:3000] for t in texts]
    docs = documents(spark, [d.decode("utf-8", "ignore") for d in data])
    data = [d.decode("utf-8", "ignore").encode() for d in data]
    starts = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for r in repeats.remove_repeats(spark, docs, 200, entries_per_task=entries_per_task).collect():
        d = data[r["doc_id"]]
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if starts[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        assert bytes(r["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert (r["n_removed"], r["n_spans"]) == (sum(gone), sum(1 for s in bytes(gone).split(b"\0") if s))


def test_packing_keeps_every_token_once(spark, texts):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(spark, documents(spark, texts), path, 1, window=64).toPandas()
    codes = packing.WordCodes(path)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = codes.tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all((own["offset"] == own["length"].cumsum() - own["length"]).all() for _, own in filled)
    totals = filled["length"].sum()
    assert len(pieces["doc_id"].unique()) == len(texts) and totals.max() == 64 and (totals < 64).sum() <= 1


def test_shards_are_even_and_flow_moves_least(spark, texts):
    assert sharding.least_moves([10, 0, 5], [5, 5, 5]) == [(0, 0, 5), (0, 1, 5), (2, 2, 5)]
    got = sharding.reshard(spark, documents(spark, texts * 5), F.lit(0), 4).toPandas()
    sizes = got[got["size"] < 10_000].groupby("shard")["size"].sum()
    assert len(got) == 5 * len(texts) and got["size"].sum() == sum(len((t or "").encode()) + 1 for t in texts) * 5
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"]) and len(sizes)
    assert (got["text_crc32"] == [zlib.crc32((texts[i % len(texts)] or "").encode()) for i in got["doc_id"]]).all()


def test_affected_shards_are_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "new_run_folder", lambda spark, purpose: str(tmp_path / purpose))
    texts = ["x" * 99] * 60 + ["y" * 99] * 20 + ["z" * 99] * 40 + [None]
    old = [0] * 60 + [1] * 20 + [2] * 40 + [2]
    rows = [(None if i % 50 == 3 else i, t, str(o)) for i, (t, o) in enumerate(zip(texts, old))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sharding.move_documents(spark, docs, F.col("source").cast("int"), 3).toPandas()
    files = spark.read.parquet(str(tmp_path / "rewritten-shards")).toPandas()
    moved = got[got["shard"] != got["old_shard"]]
    changed = set(moved["shard"]) | set(moved["old_shard"])
    assert {0, 1} <= changed and set(files["shard"]) == changed
    here = got[got["shard"].isin(changed)]
    assert sorted(zip(files["shard"], files["slot"], files["text"].map(lambda t: zlib.crc32((t or "").encode())))) == sorted(
        zip(here["shard"], here["slot"], here["text_crc32"]))
    assert len(got) == len(rows) and got["size"].sum() == 120 * 100 + 1


@pytest.mark.parametrize("probes", [240, 1])
def test_neighbour_queries_come_in_bounded_blocks(spark, monkeypatch, probes):
    search = neighbours.nearest_of

    def bounded(query_ids, *others):
        if len(query_ids) > 60:
            raise ValueError("too many queries at once")
        return search(query_ids, *others)

    monkeypatch.setattr(neighbours, "QUERIES", 30, raising=False)
    monkeypatch.setattr(neighbours, "nearest_of", bounded)
    x = np.random.default_rng(6).normal(size=(200, 4))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    # With one probe of narrow slots, queries find too little and are compared with all vectors.
    got = neighbours.nearest_vectors(spark, table, F.lit(True), k=3, tables=1, projections=1,
                                      width=1.0 if probes > 1 else 1e-5, probes=probes).toPandas()
    assert len(got) == 600 and got.groupby("query_id")["vec_id"].nunique().eq(3).all()


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).tolist()
    vectors[7:60] = [vectors[7]] * 53
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (3, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(spark, table, F.col("vec_id") % 10 == 0, k=5).toPandas()
    x, hit = np.array(vectors), 0
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = own.sort_values("rank")
        assert own["score"].to_numpy() == pytest.approx(distance[own["vec_id"]])
        hit += len(set(np.lexsort((np.arange(300), distance))[:5]) & set(own["vec_id"]))
    assert len(got) == 150 and hit >= 135


def test_url_rules(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("block", "net/*/x"))
    urls = {"http://a.Example.COM/en/1?q": ("example.com/en/", "block"), "x://example.com/de": ("com/", "allow"),
            "http://telecom/": (None, "allow"), "http://a.net/b/xyz": ("net/*/x", "block"), "example.com/en/": (None, "allow"),
            None: (None, "allow"), "http://example.com": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_toxicity_folds_and_spares():
    model = toxicity.ToxicityModel({toxicity.fold("trash").strip(): 3.0})
    found = model.automaton()
    hits = [model.features(t, found)[0] > 0 for t in ("TR4SH!", "a trаsh b", "trash can", "trash can trash", "astrash", "")]
    assert hits == [True, True, False, True, False, False]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = quality.score_quality(spark, docs, labels.where(~held)).join(
        toxicity.score(docs, toxicity.learn(spark, docs, labels.where(~held))), "doc_id")
    found = scores.join(labels.withColumnRenamed("quality", "label").where(held), "doc_id").toPandas()
    assert ((found["quality"] >= 0.5) == (found["label"] == 1)).mean() > 0.97
    assert ((found["score"] >= 0.7) == (found["toxic"] == 1)).mean() > 0.97


def prose_rows(n, seed):
    """Made-up texts of over 200 bytes without a shared passage."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(60)) for _ in range(n)]


def through_stages(spark, rows, odd_dir, monkeypatch):
    """The documents left before packing and the packed pieces; no document is too bad."""
    monkeypatch.setattr(corpus_pipeline, "LEAST_QUALITY", 0.0)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x", 1) for i, t in rows], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
    return docs.collect(), corpus_pipeline.pack_sequences(spark, docs, odd_dir).toPandas()


def test_repeated_rows_leave_one_whole_text(spark, odd_dir, monkeypatch):
    texts = prose_rows(4, 8)
    rows = [*enumerate(texts), (2, texts[2]), (2, texts[2]), (1, texts[3])]
    kept, pieces = through_stages(spark, rows, odd_dir, monkeypatch)
    assert sorted((r["doc_id"], r["text"]) for r in kept) == list(enumerate(texts))
    assert pieces["length"].sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()


def test_null_ids_are_kept_and_packed(spark, odd_dir, monkeypatch):
    texts = prose_rows(4, 9)
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (None, texts[2]), (8, texts[3])]
    kept, pieces = through_stages(spark, rows, odd_dir, monkeypatch)
    assert {r["text"]: r["doc_id"] for r in kept} == dict(zip(texts, (None, None, 7, 8))) and len(kept) == 4
    codes = packing.WordCodes(tokenizer("word_bpe_49k.json"))
    assert pieces["length"].sum() == sum(len(codes.encode(t)) // 4 + 1 for t in texts)


def test_every_stage_takes_empty_and_odd_tables(spark, texts, odd_dir):
    for docs in (documents(spark, []), documents(spark, texts)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, odd_dir)
            assert kept.columns == docs.columns
            kept.toPandas()
        assert isinstance(corpus_pipeline.pack_sequences(spark, docs, odd_dir).toPandas(), pd.DataFrame)
    empty = documents(spark, [])
    assert sharding.reshard(spark, empty, F.lit(0)).count() == 0
    assert byte_pairs.digest_codes(spark, empty, tokenizer("byte_bpe_50k.tiktoken")).toPandas().empty
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(spark, vectors, F.lit(True)).count() == 0
    assert toxicity.score(documents(spark, texts), toxicity.learn(spark, empty, spark.createDataFrame(
        [], "doc_id long, toxic int"))).count() == len(texts)


def test_rare_but_clear_insult_is_learned(spark):
    # Made-up words: one common insult, and one that only 25 of 1,500 toxic documents hold.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(300)]

    def prose(*more):
        return " ".join(rng.choices(words, k=20) + list(more))

    texts = [(prose("zorgwit" if i >= 25 else "quuxhead"), 1) for i in range(1500)] + [(prose(), 0) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, toxic) for i, (t, toxic) in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.learn(spark, docs, docs.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert min(found[i] for i in range(1500)) > 0.7 > 0.3 > max(found[i] for i in range(1500, 4500))


def test_shards_come_close_to_largest_first_placement(spark):
    rng = random.Random(2)
    sizes = [int(rng.paretovariate(1.2) * 200) for _ in range(200)]
    docs = spark.createDataFrame([(i, "x" * (n - 1)) for i, n in enumerate(sizes)], "doc_id long, text string")
    got = sharding.reshard(spark, docs, F.col("doc_id").cast("int") % 3, 8).toPandas()
    placed = [0] * 8
    for n in sorted(sizes, reverse=True):
        placed[placed.index(min(placed))] += n
    held, mean = got.groupby("shard")["size"].sum().reindex(range(8), fill_value=0), sum(sizes) / 8
    assert max(held) <= max(placed) + 0.05 * mean
    old = got.groupby("old_shard")["size"].sum()
    assert got.loc[got["shard"] != got["old_shard"], "size"].sum() <= 1.15 * (old - mean).clip(lower=0).sum()


@pytest.mark.parametrize("length", [3, 8, 20, 200])
def test_suffixes_sort_by_their_bytes(length):
    rng = random.Random(length)
    unit = bytes(rng.choices(b"ab\0\xff", k=300))
    entries = [unit, b"", unit[7:290], b"\0" * 450, bytes(rng.choices(b"ab\0\xff", k=500)), unit[:length - 1]]
    data = b"".join(entries)
    keys = repeats.suffix_order(np.frombuffer(data, np.uint8), length)[:len(data) - length + 1].tolist()
    windows = [data[i:i + length] for i in range(len(keys))]
    order = sorted(range(len(keys)), key=windows.__getitem__)
    assert all((keys[i] < keys[j]) == (windows[i] < windows[j]) and keys[i] <= keys[j] for i, j in zip(order, order[1:]))
    starts = collections.Counter(e[i:i + length] for e in entries for i in range(len(e) - length + 1))
    entry, place = repeats.repeated_windows(entries, length)
    assert list(zip(entry.tolist(), place.tolist())) == [
        (k, i) for k, e in enumerate(entries) for i in range(len(e) - length + 1) if starts[e[i:i + length]] > 1]


def test_repeats_judge_rows_that_share_an_id_apart(spark):
    one, two, three = prose_rows(3, 12)
    rows = [(None, one), (None, one), (2**60 + 1, two), (2**60 + 1, three), (None, None)]
    got = repeats.remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in got) == sorted(
        [(0, "")] * 3 + [(2**60 + 1, two), (2**60 + 1, three)])


def test_large_ids_stay_exact_beside_null(spark):
    ids = [2**60 + 1, None, 2**60 + 3, None]
    rows = spark.createDataFrame([(i, f"text {n}", f"http://a.com/{n}") for n, i in enumerate(ids)],
                                 "doc_id long, text string, url string").coalesce(1)
    model = toxicity.learn(spark, rows, spark.createDataFrame([], "doc_id long, toxic int"))
    for found in (byte_pairs.digest_codes(spark, rows, tokenizer("byte_bpe_50k.tiktoken")),
                  byte_pairs.encode_documents(spark, rows, tokenizer("byte_bpe_50k.tiktoken")),
                  simhash.with_fingerprints(rows, 3), toxicity.score(rows, model),
                  url_rules.judge_urls(rows, [("allow", "com/")], id_col="doc_id").withColumnRenamed("page_id", "doc_id")):
        assert sorted((r["doc_id"] or 0) for r in found.collect()) == [0, 0, 2**60 + 1, 2**60 + 3]


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHED_PIECES", 20)
    codec = byte_pairs.BytePairCodec.from_file(tokenizer("byte_bpe_50k.tiktoken"))
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(200)]
    for _ in range(20):
        text = " ".join(rng.choices(words, k=50))
        assert codec.decode(codec.encode(text)).decode() == text
        assert len(codec.cache) + len(codec.older) <= 20
