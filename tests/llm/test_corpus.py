"""Corpus operators against brute force and exact round trips, on small made-up rows.

The rows hold nulls, empty and long texts, ties, repeated rows and extra
columns named like an operator's own.
"""

import os
import random
import zlib
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from parcelscope.llm import (
    components,
    exact_dedup,
    language,
    mixing,
    neighbours,
    pieces,
    sharding,
    simhash,
    toxicity,
    warc,
    wavelet,
)

TEXTS = [None, "", " ", "  two  spaces ", "a b c d e", "a b  c\td e", "A b c d e", "één\nзвук 日本 x",
         "word " * 3000, "x" * 5000, "don't stop, 3.5 %", "a b c d e"]
MARKED = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", "a <|end|> b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", 1.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size double")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_shards_are_contiguous_and_even(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"),
                                    F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sorted(sharding.balanced_shards(many, 7).collect(), key=lambda r: r["doc_id"])
    sizes, slots = [0] * 7, [0] * 7
    for row in rows:
        assert row["size"] == 16 + 2 * (row["doc_id"] % 50) and row["slot"] == slots[row["shard"]]
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]] += 1
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    assert max(sizes) - min(sizes) <= 2 * 116
    assert sharding.balanced_shards(docs, 3).count() == len(TEXTS)
    assert sharding.balanced_shards(docs.limit(0), 3).count() == 0


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)],
                                  "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.mixture(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # 450 words: a is capped at 20 and the null source (5) at 180; b (2) and c (1) share 250.
    assert found == pytest.approx({"a": 20, "b": 500 / 3, "c": 250 / 3, None: 180})


def test_mix_repeats_documents_by_rate(spark, docs):
    rates = mixing.mixture(docs.select("source", mixing.word_count(F.col("text")).alias("size")),
                           (1,), 1.5, 2.0)
    copies = by_id(mixing.with_copies(docs, rates, 1))
    mixed = mixing.mix(docs, (1,), 1.5, 2.0, 1)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in copies.values())
    assert set(copies) == set(range(len(TEXTS))) and max(r["copies"] for r in copies.values()) <= 2


def weak_digest(text):
    return F.substring(F.sha2(text.cast("binary"), 256), 1, 1).cast("binary")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak_digest])
def test_exact_duplicates_match_brute_force(docs, digest):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault("".join((text or "").split(" ")).replace("\t", "").replace("\n", ""), []) \
            .append(i)
    found = by_id(exact_dedup.find_duplicates(docs, digest=digest))
    assert len(found) == len(TEXTS)
    for group in groups.values():
        stays = min(group, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in group:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (
                stays, len(group), i == stays)


def test_dropping_duplicates_keeps_one_of_repeated_rows(docs):
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9, 10]


def test_duplicates_of_documents_with_text_ids(spark):
    docs = spark.createDataFrame([("b", "x y"), ("a", "xy"), ("c", "x y"), ("d", None)],
                                 "doc_id string, text string")
    found = by_id(exact_dedup.find_duplicates(docs))
    assert {i: r["keep_id"] for i, r in found.items()} == {"a": "b", "b": "b", "c": "b", "d": "d"}


def test_keys_that_arrive_later_meet_those_remembered(spark, scratch_dir):
    def deliver(*rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/keys")
        exact_dedup.remember(spark.readStream.schema(schema).parquet(f"{scratch_dir}/keys"),
                             f"{scratch_dir}/seen")
        return {bytes(r["digest"]): (r["keep_id"], r["keep_file"], r["group_size"])
                for r in exact_dedup.remembered(spark, f"{scratch_dir}/seen").collect()}

    schema = "id long, digest binary, points int, file string"
    assert deliver((5, b"x", 3, "one"), (6, b"y", 3, "one"))[b"x"] == (5, "one", 1)
    assert deliver((9, b"x", 4, "two"), (1, b"y", 3, "two")) == {
        b"x": (9, "two", 2), b"y": (1, "two", 2)}


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [
        (1000 + i, 1001 + i) for i in range(60)] + [(5, 5)]
    top = {n: n for link in links for n in link}
    for _ in range(400):
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {n: t for n, t in top.items() if n != t}
    assert components.smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_bits_and_links_match_brute_force(spark, docs):
    hashes = simhash.shingle_hashes("B a  c\td", 3)
    assert hashes.tolist() == [xxhash.xxh64_intdigest(s, 42) for s in (b"b a c", b"a c d")]
    words = "alpha beta gamma delta epsilon zeta eta theta".split()
    rng = random.Random(1)
    base = [rng.choice(words) for _ in range(400)]
    texts = TEXTS + [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(simhash.near_duplicates(rows))
    prints = [simhash.fingerprint(simhash.shingle_hashes(t, 3)) for t in texts]
    top = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2:
                    top[i] = top[j] = min(top[i], top[j])
    assert [found[i]["component_id"] for i in range(len(texts))] == top
    assert [found[i]["fingerprint"] for i in range(len(texts))] == prints
    assert simhash.keep_one_each(rows).count() == len(set(top))


def test_links_of_fingerprints_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 20)  # so that cells are split
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), k)) for c in centres
              for k in (0, 1, 1, 2, 3, 4, 5, 6)} | {1 << b for b in range(64)}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    classes = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, id long")
    for radius in (0, 2, 3):
        lowest = list(range(len(signed)))
        pairs = [(i, j) for i, p in enumerate(signed) for j, q in enumerate(signed[:i])
                 if ((p ^ q) & (1 << 64) - 1).bit_count() <= radius]
        links = simhash.linked_classes(classes, radius).collect()
        assert {(max(r), min(r)) for r in links} <= set(pairs)

        def roots(edges):
            above = lowest[:]
            changed = True
            while changed:
                changed = False
                for i, j in edges:
                    low = min(above[i], above[j])
                    changed |= above[i] != low or above[j] != low
                    above[i] = above[j] = low
            return above

        assert roots(links) == roots(pairs)


def test_languages_and_spans(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ba", "ku", "lo"], "bb": ["strim", "grex", "volk"], "cc": ["жу", "ша", "ми"]}

    def words(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(words(lang, 40), lang) for lang in syllables for _ in range(30)]
    model = language.learn(spark.createDataFrame(rows + [(None, "aa"), ("ba", None)],
                                                 "text string, lang string"))
    asked = [words("aa", 30), words("bb", 9) + " " + words("cc", 21), None, "", "12 !!", "ბგდ"]
    found = by_id(language.identify(spark.createDataFrame(
        [(i, t, 0.0) for i, t in enumerate(asked)], "doc_id long, text string, score double"), model))
    assert [found[i]["lang_pred"] for i in range(5)] == ["aa", "cc", "und", "und", "und"]
    assert [tuple(s) for s in found[1]["spans"]] == [("bb", 9), ("cc", 21)]
    assert found[5]["lang_pred"] in model.names and found[5]["score"] == 0


def vocabulary():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_are_the_best_segmentation():
    own = vocabulary()
    gain = dict(zip(own.ids.tolist(), own.scores.tolist()))
    spelled = {own.texts[i].decode().replace(" ", "▁"): i for i in own.ids.tolist()}
    for word in ("▁international", "▁zzyzx", "▁", "▁▁▁x", "▁naïveté", "▁don't,"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[s] + gain[spelled[word[s:end]]]
                            for s in range(end) if word[s:end] in spelled))
        ids, _ = pieces.encode_words([word], own)
        assert sum(gain[i] for i in ids.tolist()) == best[-1]


def unigram_model(path, scores):
    """Write a model of the given pieces that segments by the sum of their scores."""
    model = sentencepiece_model_pb2.ModelProto()
    for piece, score in {"<unk>": 0.0, "<s>": 0.0, "</s>": 0.0, **scores}.items():
        kind = {"<unk>": 2, "<s>": 3, "</s>": 3}.get(piece, 1)
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    return path


@pytest.mark.parametrize("spaced", [True, False])
def test_pieces_equal_those_of_the_library(spark, scratch_dir, spaced):
    draw = random.Random(5)
    # Multiples of 1/8192, so that sums are exact.
    scores = {"▁": -2.5, "▁a": -3.25}
    while len(scores) < 60:
        piece = "".join(draw.choice("abcd日本") for _ in range(draw.choice([1, 2, 2, 3, 4, 6])))
        scores.setdefault(piece, -1 - draw.randrange(1 << 16) / (1 << 13))
    own = unigram_model(f"{scratch_dir}/own.model", scores)
    letters = "abcd日本?!é" + "  " * spaced
    texts = ["".join(draw.choice(letters) for _ in range(size)) for size in [*range(60), 700, 9000]]
    texts += ["??", "a??b", "é é", "ab" * 500, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(pieces.encode(docs, pieces.load_pieces(own)))
    library = sentencepiece.SentencePieceProcessor(model_file=own)
    for i, text in enumerate(texts):
        assert list(found[i]["token_ids"]) == library.encode(text or ""), text


def test_long_words_segment_alike_in_blocks(monkeypatch):
    own = vocabulary()
    draw = random.Random(3)
    words = ["▁" + "".join(draw.choice(letters) for _ in range(size))
             for letters in ("etaoin", "日本語の一人") for size in (31, 32, 33, 400, 1000)]
    whole, starts = pieces.encode_words(words, own)
    monkeypatch.setattr(pieces, "TOGETHER", 50)
    monkeypatch.setattr(pieces, "LONG", 10)
    parts, again = pieces.encode_words(words, own)
    assert parts.tolist() == whole.tolist() and again.tolist() == starts.tolist()


def test_pieces_decode_to_the_text(docs):
    own = vocabulary()
    back = by_id(pieces.decode(pieces.encode(docs, own), own))
    assert [back[i]["text"] for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert list(back[0]["token_ids"]) == []


def test_pieces_take_few_texts_at_once():
    own, docs = vocabulary(), MagicMock()
    pieces.encode(docs, own)
    pieces.decode(docs, own)
    encode, decode = (call.args[0] for call in docs.select.return_value.mapInArrow.call_args_list)
    texts = ["one more line " * 150] * 2500
    tokens = list(encode([pa.RecordBatch.from_pydict({"id": range(2500), "text": texts})]))
    back = list(decode([pa.RecordBatch.from_pydict({
        "id": range(2500), "token_ids": pa.concat_arrays([t.column(1) for t in tokens])})]))
    assert len(tokens) == 3 and [b.num_rows for b in back] == [1000, 1000, 500]
    assert [t for b in back for t in b.column(1).to_pylist()] == texts


def test_token_files_answer_like_a_list(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = TEXTS + MARKED
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    files = wavelet.in_order(wavelet.write_files(rows, scratch_dir, file, 2))
    files = spark.createDataFrame(files.collect(), files.schema)  # so that they are written once
    found = by_id(wavelet.read_files(spark, scratch_dir, files))
    start = 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [7], [3, 3, 3], [5, 70_000, 5, 9, 0]])
def test_wavelet_lookups(ids):
    data = wavelet.pack(np.array(ids, np.int32), np.array([1]), np.array([0, len(ids)]))
    file = wavelet.TokenFile(pa.BufferReader(data))
    assert file.all_ids().tolist() == ids == [file.token(i) for i in range(len(ids))]
    for token in {*ids, 4}:
        places = [i for i, value in enumerate(ids) if value == token]
        assert file.count(token) == len(places) and file.find(token, len(places)) == -1
        assert [file.find(token, n) for n in range(len(places))] == places


def test_toxicity_scores_clauses(spark):
    model = toxicity.Toxicity({"grolb": 1.0})  # "grolb" is made up
    found = model.evidence(pa.array(["you are an idiot", "an idiot", "he is not an idiot",
                                     "she said idiot", "we kill time", "I will kill you", "you grolbers",
                                     "idiot. you", "", None]))
    assert found[0] == 1.0 and found[1] == 0.6 and found[6] == 1.0 and found[7] == 0.6
    assert found[2] == pytest.approx(0.1) == found[3] and found[5] == 1.0
    assert found[4] == found[8] == found[9] == 0
    rows = [(f"fine words number {i}", 0) for i in range(60)] + [
        (f"the grolb{i} went", 1) for i in range(30)] + [(None, 1), ("x", None)]
    learned = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    scores = learned.scores(learned.evidence(pa.array(["a grolbing thing", "a fine thing", None])))
    assert scores[0] > 0.5 > scores[1] == scores[2]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = np.round(unit @ unit[q], 12)
        true = [i for i in np.lexsort((np.arange(600), -near)) if i != q][:5]
        hits += len({*true} & {*found[q].values()})
    assert hits >= 0.9 * 60 and set(found) == set(range(0, 600, 50))
    assert [found[200][k] for k in range(1, 6)] == [100, 101, 102, 103, 104]


def test_neighbours_of_nothing(spark):
    empty = spark.createDataFrame([(0, None), (50, [0.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.nearest(empty.limit(0), F.lit(True)).count() == 0


def test_more_languages_than_fit_in_a_byte(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"{a}{b}{a}{a}{b} " * 20, a + b) for a in letters for b in letters[:11]]
    table = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify(table, language.learn(table)).collect()
    assert len({r["lang"] for r in found}) == 286
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 270


def test_archives_read_back_what_was_written(spark, scratch_dir):
    warc.register(spark)
    rows = [("a", "response", "http://x/1", "2020-01-01T00:00:00Z", None, None, 0, bytearray(b"")),
            ("b", "response", "http://y/ü\n", "2020-01-01T00:00:00Z", None, None, 0,
             bytearray(os.urandom(9000))),
            ("c", "revisit", None, "2020-01-01T00:00:00Z", "b", None, 0, bytearray(b"12345"))]
    source = spark.createDataFrame(rows, warc.SCHEMA)
    source.write.format("warc").mode("append").save(f"{scratch_dir}/archive")
    back = spark.read.format("warc").load(f"{scratch_dir}/archive")
    found = by_id(back, "record_id")
    assert found["b"]["payload"] == rows[1][7] and found["b"]["target_uri"] == "http://y/ü%0A"
    assert found["a"]["payload"] == b"" and found["a"]["payload_digest"] == warc.digest(b"")
    assert found["c"]["payload"] is None and found["c"]["payload_bytes"] == 5
    assert found["c"]["refers_to"] == "b" and found["c"]["payload_digest"] == warc.digest(b"12345")
    assert back.where("record_type = 'revisit'").count() == 1
    packed = spark.read.format("warc").option("payload", "false").load(f"{scratch_dir}/archive")
    assert by_id(packed, "record_id")["b"]["payload_bytes"] == 9000
