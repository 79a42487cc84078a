"""The corpus operators against plain Python versions, on small rows with NULLs, empty texts, copies and odd columns."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from txmon.llm import bpe, chat, decontamination, labelled, neardup, quality, repeats, sharding, toxicity, vectors, warc

UPPER = str.maketrans({chr(c): chr(c - 32) for c in range(97, 123)})
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeiou") + draw.choice("lmnrstéß") for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: long and short prose, copies, near copies, shared passages, NULL and empty ones."""
    base, passage = prose(1, 400), prose(2, 60)
    near = base.split()
    near[200] = "changed"
    return [(5, base), (9, " ".join(near)), (3, base), (7, None), (8, ""), (11, "Short one"), (12, "short ONE"), (13, "aa" * 300),
            (14, prose(3, 90) + " " + passage + " " + prose(4, 90)), (15, passage.upper()), (16, prose(5, 50) + " " + passage),
            (17, "É" * 120 + "ab" * 40), (18, prose(6, 3000)), (19, " \n\t "), (20, prose(7, 30)), (21, prose(7, 30) + " x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts],
                                 "doc_id long, text string, score string, kept int, matches string").repartition(3)


def test_bpe_equals_tiktoken_and_decodes(spark, docs, texts):
    ranks = bpe.read_ranks(bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    vocabulary = bpe.Vocabulary(spark, bpe.default_ranks())
    rows = bpe.decoded(bpe.encoded(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in texts}
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in texts}
    draw, encoder = random.Random(4), bpe.Encoder(ranks)
    odd = ["".join(draw.choice("aeitn  \n\t.,'ÉñA12漢😀\x1c\x85\xa0<|>") for _ in range(40)) for _ in range(3000)]
    assert encoder.encode(odd) == [library.encode_ordinary(t) for t in odd]


def test_bpe_appends_to_known_prefixes():
    encoder, whole = bpe.Encoder(bpe.read_ranks(bpe.default_ranks())), b"incomprehensibilities"
    fresh, grown = [-1] + [None] * len(whole), [-1] + [None] * 9
    encoder.last_token(whole[:9], 9, grown)
    grown += [None] * (len(whole) - 9)
    assert encoder.last_token(whole, len(whole), grown) == encoder.last_token(whole, len(whole), fresh)
    assert all(a == b for a, b in zip(grown, fresh) if a is not None and b is not None)
    long = "é" * 20_000 + "ab" * 20_000
    assert b"".join(encoder.tokens[i] for i in encoder.encode([long])[0]) == long.encode()


def test_sharding_moves_rows_only_to_the_new_shard(spark, docs):
    rows = sharding.sharded(docs.select("doc_id", "text").unionByName(docs.select("doc_id", "text")), sharding.shard_tree(3), sharding.shard_tree(4)).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    counts = range(1, 26)
    many = spark.range(20000).select(*[sharding.shard_of(F.col("id"), sharding.shard_tree(n)).alias(str(n)) for n in counts]).toPandas()
    for n in counts:
        assert many[str(n)].value_counts().reindex(range(n), fill_value=0).between(0.8 * 20000 / n, 1.2 * 20000 / n).all()
        if n > 1:
            assert set(many[str(n)][many[str(n)] != many[str(n - 1)]]) == {n - 1}


def test_weights_decide_shares_and_move_rows_only_where_they_change(spark):
    before = {0: {0: {0: 1.0, 1: 3.0}, 1: {2: 2.0}}, 1: {2: {3: 2.0}, 3: {4: 0.0}}}
    after = {0: before[0], 1: {2: {3: 2.0}, 3: {4: 4.0}}}
    places = [sharding.place_of(F.col("id"), tree) for tree in (before, after)]
    rows = spark.range(40_000).select(*[p[c].alias(f"{c}{i}") for i, p in enumerate(places) for c in ("region", "rack", "shard")]).toPandas()
    assert (rows.shard0.value_counts(normalize=True).reindex([0, 1, 2, 3]) * 8).tolist() == pytest.approx([1, 3, 2, 2], abs=0.1)
    assert set(rows.shard1[rows.shard0 != rows.shard1]) == {4} and (rows.shard1 == 4).mean() == pytest.approx(1 / 3, abs=0.02)
    assert {tuple(x) for x in rows[["region1", "rack1", "shard1"]].values.tolist()} == {(0, 0, 0), (0, 0, 1), (0, 1, 2), (1, 2, 3), (1, 3, 4)}


def test_decontamination_equals_brute_force(spark, docs, texts):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = texts[12][1].split()
    items = [(1, " ".join(long[40:60]).translate(UPPER)), (10, "short one"), (2, None), (3, "..."), (4, prose(2, 60)), (4, "one"),
             (None, " ".join(texts[0][1].split()[10:40]))]
    windows = {}
    for item, text in items:
        w = words.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 12)) if w else []:
            windows.setdefault(tuple(w[i:i + 13]), set()).update([] if item is None else [str(item)])
    expected = {}
    for doc, text in texts:
        w, hit, found = words.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    found |= windows[tuple(w[i:i + size])]
                    hit |= set(range(i, i + size))
        expected[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated(decontamination.matches(docs, benchmark)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == expected
    longest = next(r for r in got if r.doc_id == 18).matches
    assert [(m.item_id, m.item_word, m.doc_word, m.n_words) for m in longest] == [("1", 0, 40, 20)]
    nothing = decontamination.contaminated(decontamination.matches(docs, benchmark.limit(0))).collect()
    assert len(nothing) == len(texts) and not any(r.contaminated for r in nothing)


def test_benchmark_is_searched_in_blocks_of_bounded_size(spark, docs, texts):
    held = [(i, prose(300 + i, 200)) for i in range(60)] + [(99, " ".join(texts[12][1].split()[40:60])), (98, "short one")]
    benchmark = spark.createDataFrame(held, "item_id long, text string")
    blocks = list(decontamination.benchmark_blocks(benchmark, 150_000))
    assert len(blocks) > 3 and sorted(i for b in blocks for i, _ in b) == sorted(str(i) for i, _ in held)
    for block in blocks:
        assert sum(x.nbytes for x in vars(decontamination.Suffixes(block, 13)).values() if isinstance(x, np.ndarray)) <= 150_000


def test_near_duplicates_equal_brute_force(spark, docs, texts):
    sets = {}
    for doc, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    parent = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, 85).collect()}
    assert got == {d: (len(s), parent[d], parent[d] == d) for d, s in sets.items()}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_keep_every_link_without_comparing_all_blocks(spark, monkeypatch):
    """Near copies of one text, a chain that leads away from it, and texts that share most of it but aren't linked."""
    monkeypatch.setattr(neardup, "BLOCK", 8)
    base, draw = prose(20, 300).split(), random.Random(5)

    def changed(words, n):
        words = list(words)
        for at in draw.sample(range(0, 300, 6), n):
            words[at] = f"w{draw.random()}"
        return words

    texts = [changed(base, 1) for _ in range(150)] + [changed(base, 12) for _ in range(30)]
    for _ in range(12):
        texts.append(changed(texts[-1] if len(texts) > 180 else base, 4))
    sets = [{tuple(w[i:i + 5]) for i in range(296)} for w in texts]
    parent = list(range(len(sets)))
    linked = [(a, b) for a in parent for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            parent[a] = parent[b] = min(parent[a], parent[b])
    compared, dealt = neardup.links, []
    monkeypatch.setattr(neardup, "links", lambda docs, tasks, percent: dealt.append(tasks) or compared(docs, tasks, percent))
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(rows, 85).collect()} == dict(enumerate(parent))
    assert 1 < len(set(parent)) and dealt[0].count() < 2 * neardup.BANDS * len(texts)


def test_forest_connects_a_chain_whose_ends_differ():
    draw = np.random.default_rng(1)
    every = np.sort(draw.integers(0, 2**52, 400).astype(np.uint64))
    sets = [every[i * 10:i * 10 + 200] for i in range(20)]
    marks = neardup.signatures(np.concatenate(sets), np.arange(21) * 200)
    assert len(neardup.forest(list(range(20)), sets, marks, 85)) == 19


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101)], "u long, v long")
    got = {r.node: r.component for r in neardup.components(edges).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {101: 100, 102: 100}


def left_of(texts):
    """Size, removed bytes, removed runs and remaining bytes of every text once strings seen before are cut out."""
    seen, expected = set(), {}
    for doc, text in sorted(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        expected[doc] = (len(raw), sum(covered), len(re.findall(b"\1+", bytes(covered))),
                         bytes(c for c, gone in zip(raw, covered) if not gone))
    return expected


def test_repeats_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert got == left_of(texts)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_repeats_after_a_common_header_are_compared_in_bounded_parts(spark, monkeypatch):
    suffixes, limit = repeats.later_suffixes, 20_000

    def bounded(data, starts):
        assert len(data) <= 2 * limit
        return suffixes(data, starts)

    monkeypatch.setattr(repeats, "later_suffixes", bounded)
    monkeypatch.setattr(repeats, "SUFFIXES", limit // 4)
    monkeypatch.setattr(repeats, "HELD", limit, raising=False)
    header = prose(10, 40).encode()[:90].decode(errors="ignore")
    texts = [(i, f"{prose(1000 + i, 20)} {header} {prose(2000 + i % 700, 3)} {prose(3000 + i, 20)}") for i in range(1000)]
    rows = spark.createDataFrame(texts + texts[:50], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(rows).collect()}
    expected = left_of(texts)
    assert got == expected and sum(e[1] > 0 for e in expected.values()) >= 300


def test_repeated_rows_lose_nothing(spark):
    text = prose(8, 100)
    got = repeats.without_repeats(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (1, text), (1, text)]


def test_frequent_phrases_are_known_before_the_shuffle(spark):
    header = prose(13, 60)
    texts = [(i, f"{header} {prose(5000 + i, 30)}") for i in range(400)] + [(1000, "a" * 300_000), (1001, "a" * 5000 + "b")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    parsed = repeats.parse(rows.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text")))
    assert parsed.groupBy("trigger").count().agg(F.max("count")).first()[0] <= 400
    assert parsed.where("doc >= 1000").count() < 200 and parsed.where("not known").groupBy("trigger", "phrase").count().where("count > 2").isEmpty()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(rows.repartition(5)).collect()}
    assert got == left_of(texts)


def test_rows_without_id_keep_their_own_repeats(spark):
    # made-up texts with the same 32-bit hash, of which one repeats a document
    own, other = f"{prose(11, 60)} 4719", f"{prose(12, 60)} 73650"
    rows = spark.createDataFrame([(1, prose(11, 60)), (None, own), (None, other)], "doc_id long, text string")
    assert rows.where("doc_id is null").select(F.hash(F.col("text").cast("binary"))).distinct().count() == 1
    assert {r.text for r in repeats.without_repeats(rows).collect()} == {prose(11, 60), " 4719", other}


def test_long_texts_are_parsed_in_pieces(monkeypatch):
    data = np.frombuffer(prose(9, 3000).encode(), np.uint8)
    whole = repeats.phrases(data, np.array([0, len(data)]))
    monkeypatch.setattr(repeats, "PIECE", 5000)
    starts = 0
    for _, _, a, b in repeats._pieces(np.array([0, len(data)])):
        starts += repeats.phrases(data[a:b], np.array([0, b - a]))[4].sum()
    assert starts == whole[4].sum() == len(data) - 99


def test_archives_give_back_every_page(spark, tmp_path):
    # made-up payloads that imitate record headers and line ends
    pages = [(4, "http://a/\r\nx", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (2, None, None), (3, "u", ""), (9, "u", "é\r\r\n"),
             (1, "v", "é\r\r\n"), (7, "v", "é\r\r\n"), (5, "w", "\n")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: (r.record_type, r.refers_to, bytes(r.payload), r.payload_digest) for r in warc.read_archives(spark, path).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    assert got == {4: ("response", None, pages[0][2].encode(), digest(pages[0][2])), 2: ("response", None, b"", digest("")),
                   3: ("revisit", 2, b"", digest("")), 1: ("response", None, "é\r\r\n".encode(), digest("é\r\r\n")),
                   7: ("revisit", 1, b"", digest("é\r\r\n")), 9: ("revisit", 1, b"", digest("é\r\r\n")),
                   5: ("response", None, b"\n", digest("\n"))}


def test_revisits_name_their_response(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (2, "http://b/", "x")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    text = "\n".join(r.value for r in spark.read.text(str(tmp_path / "w")).collect())
    (own,) = set(re.findall(r"WARC-Type: response\s+WARC-Record-ID: (\S+)", text))
    revisit = text[text.index("WARC-Type: revisit"):].split("WARC/1.1")[0]
    assert f"WARC-Refers-To: {own}" in revisit and "WARC-Refers-To-Target-URI: http://a/" in revisit and f"WARC-Profile: {warc.PROFILE}" in revisit
    assert "HTTP/1.1 200 OK" in text and warc.read_archives(spark, str(tmp_path / "w")).count() == 2


def test_search_skips_blocks_of_distant_vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.eye(8)[i // 256] + draw.normal(0, 0.02, 8)]) for i in range(2048)]
    held, skipped = vectors.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), spark.sparkContext.accumulator(0)
    got = vectors.top_k(held.where("vec_id % 256 = 0"), held, 5, skipped).collect()
    assert len(got) == 40 and all(r.query_id // 256 == r.vec_id // 256 for r in got)
    assert skipped.value >= 40  # of 64 pairs


def test_chat_examples_read_back(spark):
    # made-up turns that imitate the template's markers
    said = [(1, 0, "user", "### user: a </turn>\n\\"), (1, 1, "assistant", "b\\</turn> \\\\###"), (1, 2, "user", None), (1, 3, "assistant", "c"),
            (1, 4, "user", "last"), (2, 0, "a: b", "no reply"), (None, 0, None, "x"), (3, 0, "assistant", "")]
    rows = chat.examples(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"))
    first = [r for r in rows.collect() if r.conv_id == 1]
    assert [(r.target, chat.unescape(r.text[r.loss_start:r.loss_end])) for r in first] == [(1, "b\\</turn> \\\\###"), (3, "c"), (None, "")]
    got = {r.conv_id: r for r in chat.read_back(rows).collect()}
    for conv in {s[0] for s in said}:
        own = [(role or "", text or "") for c, _, role, text in said if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "RANGE", 300)
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 8) / 4]) for i in range(700)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] + [0.0] * 7), (904, [1.0, 1.0])]
    held = vectors.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {}
    for r in vectors.top_k(held.where("vec_id % 50 = 0"), held).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    valid = {i: np.floor(256 * np.pad(np.array(v), (0, 8 - len(v)))) for i, v in rows[:700] + rows[-1:]}
    for query in range(0, 700, 50):
        best = sorted((-int(valid[query] @ v), i) for i, v in valid.items() if i != query)[:5]
        assert sorted(got.pop(query)) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert not got


def held_out_accuracy(scored, folder, spark, label):
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg({label: "max"}), "doc_id").where("held_out").toPandas()
    return (rows.predicted == rows[f"max({label})"]).mean()


def test_classifiers_on_held_out_rows(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    assert held_out_accuracy(toxicity.score_toxicity(spark, folder), folder, spark, "toxic") > 0.97
    assert held_out_accuracy(quality.score_quality(spark, folder), folder, spark, "quality") > 0.95


def test_classifiers_take_odd_rows_and_no_labels(spark, docs, texts):
    none = spark.createDataFrame([(5, None), (None, 1), (9, 7)], "doc_id long, toxic int")
    machine = toxicity.fitted(labelled.sample(docs, none, "toxic", 5, 0), "toxic")
    rows = toxicity.scored(docs, machine).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    shared = spark.sparkContext.broadcast(np.hstack([quality.context_vectors(docs), quality.index_vectors()]))
    network = quality.fitted(labelled.sample(docs, none, "toxic", 3, 1), "toxic", shared)
    assert 0 <= network.scores(np.zeros((1, 66)))[0] <= 1
