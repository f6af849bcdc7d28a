"""Tokens, packing, mixing, near duplicates, neighbours and quality scores on small made-up corpora."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from credscope.llm import id_coder
from credscope.llm.compression_quality import fit_quality_model, keep_good, score_quality
from credscope.llm.id_coder import decode_ids, encode_ids
from credscope.llm.mixture import mix_sources, mixture_totals, repeat_to_mixture, share_out
from credscope.llm.near_duplicates import _in_bounded_groups, near_duplicates, parity_sketch, possible_links, signatures
from credscope.llm.neighbours import nearest_neighbours
from credscope.llm.packing import pack_documents
from credscope.llm.token_files import read_token_files, write_token_files
from credscope.llm.tokens import PieceTokenizer
from credscope.session import fresh_work_dir

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 7))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, source string, size string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(n: int) -> list[str]:
    return RNG.choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(prose(RNG.choice([1, 5, 60, 400]))) + RNG.choice(["", "\n", ". É!"]), f"s{i % 3}", "x")
            for i in range(150)]
    rows += [(150, None, "s0", "x"), (151, "", None, "x"), (152, "  a  b\n", None, "x"),
             (153, " ".join(prose(9000)), "s1", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = PieceTokenizer(tokenizer(name))
    letters = "abE  ,.*'sS1\t\n\r\x0b\x1c\x85\xa0　​éßİΣK٣한🙂<|>…́"
    plain = Tokenizer.from_file(tokenizer(name))
    special = [t.content for t in plain.get_added_tokens_decoder().values()] + ["<|endoftext|>"]
    texts = ["".join(RNG.choices([*letters, *special], k=RNG.randint(0, 40))) for _ in range(3000)] \
        + ["it's we'LL", *[f"a{s}b {s}{s} c" for s in special]]
    whole = plain.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(w.ids, "<u4").tobytes() for w in whole]


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, [65535] * 3000, list(range(0, 60000, 7)), [3, 9, 4] * 3000])
def test_coder_round_trip(ids):
    ids = np.array(ids, "<u4")
    blocks, sums = encode_ids(ids)
    assert (decode_ids(blocks, sums, len(ids)) == ids).all()


def test_coder_learns_frequencies_and_followers():
    """Single draws take little more than their entropy, and repeated phrases less than that of their ids."""
    draws = np.random.default_rng(5)
    alone = np.minimum(draws.zipf(1.3, 40_000), 40_000) * 7919 % 50_000
    phrases = np.concatenate([alone[i:i + 20] for i in draws.integers(0, 60, 2000) * 20])
    for ids, most in ((alone, 1.35), (phrases, 0.8)):
        counts = np.unique(ids, return_counts=True)[1]
        entropy = -(counts / len(ids) * np.log2(counts / len(ids))).sum()
        assert 8 * sum(map(len, encode_ids(ids)[0])) / len(ids) < most * entropy


def test_coder_round_trip_of_many_contexts():
    """Two ids that follow 60,000 others, random ids, and a passage that comes again after them."""
    many = np.stack([np.arange(60_000), np.full(60_000, 5), np.full(60_000, 6)], 1).ravel()
    ids = np.concatenate([many, np.random.default_rng(5).integers(0, 1 << 16, 50_000), many[:90_000]]).astype("<u4")
    blocks, sums = encode_ids(ids)
    assert (decode_ids(blocks, sums, len(ids)) == ids).all()


def test_coder_takes_few_steps_an_id(monkeypatch):
    """Whole ids are coded, not their bits: most take one or two choices, and never more than four."""
    steps = []
    code = id_coder._Encoder.code
    monkeypatch.setattr(id_coder._Encoder, "code", lambda self, *parts: (steps.append(len(parts[0])), code(self, *parts)))
    encode_ids(np.minimum(np.random.default_rng(5).zipf(1.3, 40_000), 40_000))
    assert sum(steps) < 3 * 40_000


def test_coder_notices_damage():
    blocks, sums = encode_ids(np.arange(3000))
    with pytest.raises(ValueError):
        decode_ids([blocks[0][:40] + b"\0\0\0\0" + blocks[0][44:], *blocks[1:]], sums, 3000)


def test_token_files_round_trip(spark, docs):
    path = fresh_work_dir(spark, "test-tokens")
    write_token_files(docs, tokenizer("word_bpe_49k.json"), path)
    plain, at = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = sorted(read_token_files(spark, path).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_packing_loses_nothing_and_pads_nothing(docs):
    rows = pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for doc in docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*plain.encode(doc.text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())


def test_targets_are_shared_out():
    assert share_out([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert share_out([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert share_out([0, 0], [5, 2]) == [0, 0]


def test_mix_meets_targets(docs):
    rows = mixture_totals(mix_sources(docs)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 154
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    again = mixture_totals(mix_sources(docs.repartition(3))).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)
    assert repeat_to_mixture(docs, mix_sources(docs)).columns == docs.columns


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, words, percent):
    texts = [None, "", "a", "A", "a b", *[" ".join(prose(n)) for n in (8, 12, 20)]]
    for n in (11, 14, 21, 40, 150, 400):
        base = prose(n)
        for _ in range(25):
            copy = list(base)
            for _ in range(RNG.randint(0, 1 + n // 40)):
                copy[RNG.choice([0, -1, RNG.randrange(n)])] = RNG.choice(WORDS)
            texts.append(" ".join(copy[:n - RNG.randint(0, 2)]))
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or {tuple(w)} - {()} for w in split]
    root = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_texts_that_share_an_id_are_grouped_apart(spark):
    one, two = prose(60), prose(60)
    rows = [(5, one), (5, two), (3, [*one[1:], "other"]), (9, two), (7, prose(60))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (7, 7), (9, 5)]


def test_many_holders_of_a_fragment_are_compared_in_bounded_groups(spark):
    sizes = [10, 12, 100, 124, 125, 1000, 1250]
    rows = [(i, n, 7, blocks) for blocks in (1, 3) for i, n in enumerate(sizes, 10 * blocks)]
    held = spark.createDataFrame(rows, "digest long, n_shingles long, holders long, blocks int") \
        .withColumn("holders", F.col("blocks").cast("long")).withColumn("bits", F.lit(b"x"))
    groups: dict[tuple, dict[int, int]] = {}
    for r in _in_bounded_groups(held, 80).collect():
        groups.setdefault((r.holders, r.level, r.low, r.high), {})[r.digest] = r.n_shingles
    assert [sorted(g.values()) for key, g in groups.items() if key[0] == 1] == [sizes]
    parted = [g for key, g in groups.items() if key[0] == 3]
    assert all(max(g.values()) < 2 * min(g.values()) for g in parted)
    for i, n in enumerate(sizes, 30):
        for j, m in enumerate(sizes, 30):
            assert 80 * max(n, m) > 100 * min(n, m) or any(i in g and j in g for g in parted)


def test_short_similar_sets_share_a_signature():
    """Texts of 13 words that differ in the last one have 9 shingles and share 8."""
    draws = np.random.default_rng(11).integers(0, 1 << 63, (40_000, 10), dtype=np.uint64) << np.uint64(1)
    missed = sum(set(signatures(np.sort(d[:9]), 80).tolist()).isdisjoint(signatures(np.sort(d[1:]), 80).tolist())
                 for d in draws)
    assert missed == 0


def test_repeated_and_null_ids_are_handled_by_row(spark):
    one, two, three = (" ".join(prose(300)) for _ in range(3))
    rows = [(5, one), (5, one), (3, one), (5, two), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted([(3, one), (5, two), (0, three)])
    alone = docs.where("doc_id is null").limit(1)
    assert repeat_to_mixture(alone, mix_sources(alone)).count() == 1


def test_neighbours_reach_recall_and_order_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [1.0, None] * 8), (3080, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20)) and all(len(x) == 20 for x in got.values())
    hits = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert [s for _, s in found] == pytest.approx([scores[i] for i, _ in found])
    assert hits >= 0.9 * 20 * len(got)


def test_quality_scores_separate_held_out_texts(spark):
    good = [(i, " ".join(prose(RNG.randint(60, 300))) + ".", 1) for i in range(0, 600, 2)]
    bad = [(i, "!! ".join(w.upper() for w in prose(RNG.randint(60, 300))), 0) for i in range(1, 600, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = fit_quality_model(rows.drop("quality"), rows.where("doc_id < 400").select("doc_id", "quality"))
    held_out = score_quality(rows, model).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held_out]) > 0.95
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(empty, model).collect())
    assert keep_good(rows, model, 0.0).count() == 600
    unlabelled = fit_quality_model(rows, rows.select("doc_id", "quality").limit(0))
    assert {r.score for r in score_quality(empty, unlabelled).collect()} == {0.5}


def test_sketches_part_only_sets_below_the_threshold():
    """Sets that share half a passage fall apart; a similar pair always stays together, whatever the sizes."""
    draw = np.random.default_rng(3)

    def fresh(n: int) -> np.ndarray:
        return draw.integers(0, 1 << 63, n, dtype=np.uint64)

    def roots(sets: list[np.ndarray]) -> np.ndarray:
        return possible_links(np.array([len(s) for s in sets]), [parity_sketch(s) for s in sets], 80)

    passage = fresh(60)
    assert len(set(roots([np.unique(np.concatenate([passage, fresh(60)])) for _ in range(40)]))) == 40
    pairs = []
    for n in (1, 9, 255, 256, 257, 1024, 5000):
        base = fresh(n)
        pairs.append([np.unique(base), np.unique(np.concatenate([base[n // 10:], fresh(n // 10)]))])
    for pair in pairs:
        assert len(np.intersect1d(*pair)) >= 0.8 * len(np.union1d(*pair))
        assert len(set(roots(pair))) == 1
    together = roots([s for pair in pairs for s in pair])
    assert (together[::2] == together[1::2]).all()
