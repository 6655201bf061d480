"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import zlib
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitflow.llm import queries, vector_dedup
from visitflow.llm.components import connected_components
from visitflow.llm.language_id import identify_languages
from visitflow.llm.mixing import mix_sources, poisson_steps
from visitflow.llm.nearest_vectors import Forest, nearest_vectors
from visitflow.llm.ngram_join import near_duplicates, one_of_each_group
from visitflow.llm.packing import fillings, pack_documents, sequences
from visitflow.llm.quality import score_quality
from visitflow.llm.shingles import shingle_set
from visitflow.llm.token_counts import PieceCounter, count_tokens
from visitflow.llm.tokens import text_encoder
from visitflow.llm.toxicity import score_toxicity
from visitflow.llm.training_order import feistel_slots, read_sequences, write_training_order
from visitflow.llm.vector_dedup import near_duplicate_vectors

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer_file() -> str:
    return queries.tokenizer("byte_bpe_50k.json")


def components(nodes, links) -> dict:
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: near copies with one to many words changed, exact copies and odd rows."""
    rng = np.random.default_rng(1)
    rows, shared = [], " ".join(f"s{i}" for i in range(30))
    for group in range(12):
        words = [f"w{x}" for x in rng.integers(0, 5_000, rng.integers(8, 120))]
        for copy in range(8):
            own = list(words)
            for at in rng.integers(0, len(own), copy // 2):
                own[at] = f"x{rng.integers(1_000)}"
            rows.append((group * 10 + copy, " ".join(own) + (f" {shared}" if group % 3 == 0 else "")))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "One"), (504, "one"), (505, "a b c"), (506, "A\tb  C"), (507, "w" * 300_000), (None, rows[0][1])]
    rows += [rows[0], (600, " ".join(f"long{i % 997}" for i in range(60_000)))]
    return spark.createDataFrame([(i, t, "en", None if i == 3 else "s", len(t or "")) for i, t in rows], DOCUMENT).cache()


def test_near_duplicates_equal_brute_force(documents):
    rows = [(r["doc_id"], set(shingle_set(r["text"] or "").tolist())) for r in documents.collect() if r["doc_id"] is not None]
    links = [(a, b) for (a, x), (b, y) in combinations(rows, 2) if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    low = components([a for a, _ in rows], links)
    found = near_duplicates(documents).where("doc_id is not null").collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == sorted((a, len(x), low[a]) for a, x in rows)
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({a for a, _ in rows if low[a] == a})


def test_large_groups_of_near_copies_are_linked_like_small_ones(spark):
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(150):
        own = list(base)
        for at in rng.integers(0, 60, rng.integers(1, 4)):
            own[at] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(own))
    sets = [set(shingle_set(t).tolist()) for t in texts]
    links = [(a, b) for a, b in combinations(range(150), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = components(range(150), links)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == low


def test_a_common_text_with_own_words_is_linked_to_its_copies(spark):
    """Made-up texts: 80 near copies, and one more with a long tail whose shingles have the smallest hashes."""
    base = [f"w{i}" for i in range(200)]
    longer = list(base)
    for i in range(60):
        longer.append(min((f"own{i}x{j}" for j in range(40)), key=lambda w: shingle_set(" ".join([*longer[-4:], w]))[0]))
    texts = [" ".join([*base, f"x{i}"]) for i in range(80)] + [" ".join(longer)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict.fromkeys(range(81), 0)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [(i, (base[i % 60] * (1 + i % 3) + rng.normal(size=16) * (0.0 if i % 7 == 0 else 0.15)).tolist(), i % 2) for i in range(400)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [math.inf] * 16, 0), rows[5]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").cache()


def usable(embeddings, labelled):
    rows = {r["vec_id"]: (np.array(r["embedding"]), r["label"]) for r in embeddings.collect() if r["vec_id"] < 900 or (r["vec_id"] == 904 and not labelled)}
    return sorted(rows), rows


def test_vector_duplicates_equal_brute_force(embeddings):
    ids, rows = usable(embeddings, labelled=True)
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a, b in combinations(ids, 2) if rows[a][1] == rows[b][1] and cosine(rows[a][0], rows[b][0]) >= 0.93]
    low = components(ids, links)
    found = {r["vec_id"]: r for r in near_duplicate_vectors(embeddings).collect()}
    assert {i: found[i]["component_id"] for i in ids} == low
    assert {i: found[i]["n_links"] for i in ids} == {i: sum(i in x for x in links) for i in ids}
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i in range(900, 906))


def test_vector_duplicates_in_many_small_blocks(embeddings, monkeypatch):
    """Blocks of a few rows, so that lists meet in many pairs and some blocks are empty."""
    whole = {r["vec_id"]: tuple(r) for r in near_duplicate_vectors(embeddings).collect()}
    monkeypatch.setattr(vector_dedup, "BLOCK", 4)
    assert {r["vec_id"]: tuple(r) for r in near_duplicate_vectors(embeddings).collect()} == whole


def test_nearest_vectors_find_most_true_neighbours(embeddings):
    ids, rows = usable(embeddings, labelled=False)
    found = nearest_vectors(embeddings, F.col("vec_id") % 20 == 0, k=10).collect()
    right = total = 0
    for query in (i for i in ids if i % 20 == 0):
        want = sorted((i for i in ids if i != query), key=lambda i: (-(rows[i][0] @ rows[query][0]), i))[:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert all(s == pytest.approx(rows[i][0] @ rows[query][0], abs=1e-12) for _, i, s in got)
        right, total = right + len({i for _, i, _ in got} & set(want)), total + 10
    assert right / total >= 0.9


def test_recall_does_not_depend_on_one_long_vector(spark):
    """20,000 made-up vectors in clusters, one of them ten times as long."""
    rng = np.random.default_rng(8)
    data = rng.normal(size=(100, 32))[rng.integers(0, 100, 20_000)] + 0.5 * rng.normal(size=(20_000, 32))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[77] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    queries_ = np.arange(0, 20_000, 100)
    scores = data[queries_] @ data.T
    scores[np.arange(len(queries_)), queries_] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[q] & set(t)) / 20 for q, t in zip(queries_.tolist(), true.tolist(), strict=True)]) >= 0.9
    rest = np.delete(data, 77, axis=0)
    forest = Forest(rest[:16_384], len(rest), 1.0, 20)
    leaves = forest.leaves(rest)
    compared = [np.isin(leaves, probed).sum() / len(leaves) for probed in forest.probes(data[queries_])]
    assert np.mean(compared) <= 0.6


def test_nearest_vectors_with_ties_and_few_candidates(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(1500)] + [(5000, [2.0, 0.0], "x"), (None, [9.0, 9.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = sorted(map(tuple, nearest_vectors(table, F.col("vec_id") == 3, k=4).collect()))
    assert found == [(3, 1, 5000, 2.0), (3, 2, 0, 1.0), (3, 3, 1, 1.0), (3, 4, 2, 1.0)]
    few = sorted(map(tuple, nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 2).collect()))
    assert few == [(2, 1, 0, 1.0), (2, 2, 1, 1.0)]


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    texts = ["", " ", "a  b", "x\n\ny \n z", "it's <|endoftext|> 12 3", "é  è ñ", "日本 語", "\x1c a\x85b"]
    want = [e.ids for e in Tokenizer.from_file(tokenizer_file()).encode_batch(texts, add_special_tokens=False)]
    encode = text_encoder(tokenizer_file())()
    assert [encode(t).tolist() for t in texts] == want


def test_packing_is_whole_gapless_and_tight(documents):
    packed = pack_documents(documents, tokenizer_file()).cache()
    encode = text_encoder(tokenizer_file())()
    want = sorted((r["doc_id"] or -1, [*encode(r["text"] or "").tolist(), 2]) for r in documents.collect())
    rows, texts, places = packed.collect(), {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert (zlib.crc32(r["ids"]), len(ids)) == (r["ids_crc32"], r["length"])
        texts.setdefault(r["doc_id"] or -1, {}).setdefault(r["start"], ids.tolist())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in texts.items()} == dict(want)
    for own in places.values():
        ends = [0] + [a + b for a, b in sorted(own)]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    assert len(places) <= -(-sum(r["length"] for r in rows) // 1024) + 1
    joined = sequences(packed).collect()
    assert all(len(r["ids"]) == 4 * sum(n for _, n in places[r["sequence_id"]]) for r in joined)


def test_fillings_use_every_piece_once():
    counts = {7: 3, 5: 4, 3: 3}
    plan = fillings(counts, 10)
    used = {x: sum(f.count(x) * n for f, n in plan) for x in counts}
    assert used == counts and all(sum(f) <= 10 for f, _ in plan)
    assert sum(n for _, n in plan) == 5


def test_each_filling_wastes_as_little_as_possible():
    rng = random.Random(1)
    for _ in range(200):
        counts = {x: rng.randint(1, 3) for x in rng.sample(range(2, 30), rng.randint(1, 4))}
        room, parts = rng.randint(30, 60), [[x * n for n in range(c + 1)] for x, c in counts.items()]
        longest = max(counts)
        filling = fillings(counts, room)[0][0]
        least = min(room - sum(used) for used in product(*parts) if sum(used) <= room and used[list(counts).index(longest)])
        assert room - sum(filling) == least and longest in filling


def test_training_order_is_a_permutation_and_reads_back(spark, documents, scratch):
    assert all(sorted(feistel_slots(np.arange(n), n, 9)) == list(range(n)) for n in (1, 2, 5, 64, 1000))
    index = write_training_order(documents, scratch, tokenizer_file(), key=4, length=64, per_shard=100).orderBy("slot").collect()
    assert [r["slot"] for r in index] == list(range(len(index)))
    read = list(read_sequences(scratch, 0, 10**9, length=64, per_shard=100))
    assert [zlib.crc32(ids[: r["n_tokens"]].tobytes()) for ids, r in zip(read, index, strict=True)] == [r["tokens_crc32"] for r in index]
    assert (next(read_sequences(scratch, 150, 1, length=64, per_shard=100)) == read[150]).all()
    encode = text_encoder(tokenizer_file())()
    assert sum(r["n_tokens"] for r in index) == sum(len(encode(r["text"])) + 1 for r in documents.collect() if r["text"])
    assert write_training_order(documents.limit(0), f"{scratch}/none", tokenizer_file(), key=4).count() == 0


def permuted(number: int, count: int, key: int) -> int:
    """The same keyed permutation for one number, in whole numbers of Python."""
    limit = 2**64

    def mixed(x):
        x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % limit
        x = (x ^ x >> 27) * 0x94D049BB133111EB % limit
        return x ^ x >> 31

    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    while True:
        left, right = number >> half, number % 2**half
        for i in range(1, 7):
            left, right = right, left ^ mixed((right + mixed((i + key) % limit)) % limit) % 2**half
        number = left << half | right
        if number < count:
            return number


def test_training_order_equals_one_worked_out_on_its_own(spark, scratch):
    texts = [f"word{i} " * (i % 40) for i in range(200)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot int").coalesce(1)
    write_training_order(table, scratch, tokenizer_file(), key=11, length=32, per_shard=50)
    encode = text_encoder(tokenizer_file())()
    stream = [x for t in texts if t for x in [*encode(t).tolist(), 50256]]
    whole = [stream[i : i + 32] for i in range(0, len(stream), 32)]
    expected = dict(zip([permuted(i, len(whole), 11) for i in range(len(whole))], whole, strict=True))
    found = [ids.tolist() for ids in read_sequences(scratch, 0, 10**9, length=32, per_shard=50)]
    assert found == [expected[i] + [50256] * (32 - len(expected[i])) for i in range(len(whole))]


def greedy(word, first, later):
    at = count = 0
    while at < len(word):
        known = first if at == 0 else later
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_piece_counts_equal_greedy_matching():
    rng = np.random.default_rng(6)
    word = lambda n: "".join(rng.choice(list("abc"), rng.integers(1, n)))
    for _ in range(30):
        first, later = {word(5) for _ in range(8)}, {word(5) for _ in range(8)}
        counter = PieceCounter(first, later)
        for w in {word(12) for _ in range(200)}:
            assert counter.count(w) == greedy(w, first, later), (w, first, later)


def test_mixing_meets_target_shares(spark):
    rows = [(i, f"t{i}", "en", "big" if i % 10 else "small", 2) for i in range(20_000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCUMENT), {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    odd = spark.createDataFrame([(i, f"t{i}", "en", None if i % 2 else "", 2) for i in range(400)], DOCUMENT)
    for wanted, other in (("", None), (None, "")):
        only = {r["source"] for r in mix_sources(odd, {wanted: 1.0, "unknown": 3.0}).select("source").distinct().collect()}
        assert only == {wanted} and other not in only
    assert poisson_steps(0.0)[0] == 1 and poisson_steps(2.0)[1] == pytest.approx(3 * math.exp(-2))


def test_classifiers_on_held_out_documents(spark):
    documents, labels = queries.read_table(spark, SMALL, "documents"), queries.read_table(spark, SMALL, "labels")
    truth = documents.select("doc_id", "lang").join(labels, "doc_id")
    share = lambda df, right: df.join(truth, "doc_id").where("held_out").agg(F.avg(F.expr(right).cast("double"))).first()[0]
    assert share(queries.document_languages(spark, SMALL), "lang_pred = lang") >= 0.95
    for found, label, rare in ((queries.document_quality(spark, SMALL), "quality", 0), (queries.document_toxicity(spark, SMALL), "toxic", 1)):
        known = found.join(truth, "doc_id").where("held_out").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("right"))
        right = {r[label]: r["right"] for r in known.collect()}
        assert right[rare] >= 0.6 and right[1 - rare] >= 0.9, (label, right)
    assert documents.count() == queries.document_toxicity(spark, SMALL).count()


def test_empty_tables_and_clashing_columns(spark, documents):
    empty = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    results = [
        near_duplicates(empty), one_of_each_group(empty), mix_sources(empty), pack_documents(empty, tokenizer_file()),
        identify_languages(empty, F.lit(True)), score_quality(empty, empty, labels), score_toxicity(empty, empty, labels),
        count_tokens(empty, queries.tokenizer("piece_bpe_32k.model")), near_duplicate_vectors(vectors), nearest_vectors(vectors, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    clashing = documents.select("*", F.lit(1).alias("score"), F.lit("x").alias("_of"), F.lit(2).alias("group"), F.lit(3).alias("n_tokens"))
    assert mix_sources(clashing).columns == clashing.columns == one_of_each_group(clashing).columns
    assert score_quality(clashing, clashing, labels).count() == documents.count()
    assert count_tokens(clashing, queries.tokenizer("piece_bpe_32k.model")).count() == documents.count()
