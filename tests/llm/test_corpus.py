"""Corpus operators against brute force, on small odd tables built here.

All texts, ids and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstat.llm import chat, lines, mixing, passages, phrases, quality, rangecoder, simhash, tokens, toxicity, vectors
from reelstat.llm.links import Forest, tile_buckets

DOCS = "doc_id long, text string, source string, n_words string, score int"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll lagoon mesa notch oasis prairie quarry ridge".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 300)
    long_line = "Terms apply to every visitor of this harbour site."
    found = [None, "", "  \n\t", "One", base, base, base.replace("amber", "Amber", 3), base + " tail", prose(2, 4000)]
    found += [f"{prose(k, 12)}\n  {long_line.upper() if k % 2 else long_line}\n{prose(k, 50)}" for k in range(10, 17)]
    return [*found, prose(3, 30) + " " + prose(99, 20) + " end", prose(99, 9), "é" * 500 + " x " + "é" * 500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ["a", None, "b", "c"][k % 4], "clash", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


def test_fingerprint_groups_equal_brute_force(docs):
    got = simhash.near_duplicates(docs).collect()
    ids, fps = zip(*sorted({(r.doc_id, int(r.fingerprint, 16)) for r in got}))
    forest = Forest(len(ids))
    for i, a in enumerate(fps):
        near = np.array([j for j, b in enumerate(fps) if (a ^ b).bit_count() <= 3])
        forest.link(np.full(len(near), i), near)
    roots = forest.roots(np.arange(len(ids)))
    assert {r.doc_id: r.component_id for r in got} == {d: ids[r] for d, r in zip(ids, roots)}
    assert len(got) == docs.count() and fps[0] == fps[1] == fps[2] == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (prose(k, 200) for k in (1, 2, 3))
    rows = [(1, a), (1, a), (5, a), (7, b), (7, c), (2, c), (None, b), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.withColumn("row_no", F.lit("mine")), "").collect()
    assert sorted(map(tuple, kept)) == sorted([(1, a, "mine"), (7, b, "mine"), (2, c, "mine")])


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    random = np.random.default_rng(0)
    near = [int(1 << a | 1 << b) for a, b in random.integers(0, 40, (300, 2))]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: docs)
    deal = simhash.tile_buckets
    monkeypatch.setattr(simhash, "tile_buckets", lambda rows, node: deal(rows, node, 20))
    frame = spark.createDataFrame([(k, fp) for k, fp in enumerate(near)], "doc_id long, fp long")
    assert {r.component_id for r in simhash.near_duplicates(frame).collect()} == {0}


@pytest.mark.parametrize("ids", [[], [0], [65535] * 1025, list(range(3000)), [1, 2, 3] * 700])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint16)
    assert (rangecoder.decode_ids(rangecoder.encode_ids(ids), len(ids)) == ids).all()


def test_damaged_token_block_is_found():
    packed = [*tokens.pack_frame([(1, np.arange(5000, dtype=np.uint16).tobytes())])]
    packed[3] = packed[3][:-40] + bytes(8) + packed[3][-32:]
    with pytest.raises(ValueError, match="damaged"):
        list(tokens.unpack_frame(*packed))


def test_token_files_hold_whole_texts_in_order(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for doc, text in sorted([*enumerate(texts), (4, texts[4])], key=lambda x: x[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokens.tokenize_documents(docs).collect())) == expected


def test_control_strings_get_the_ids_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["an <|endoftext|> inside", "<|endoftext|>", "a <|endoftext|><|endoftext|>b", "<|endoftext| > plain"]
    expected = [e.ids for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in tokens.WordEncoder(file).encode(texts)] == expected
    assert 50256 in expected[0] and 50256 not in expected[3]


def test_mix_meets_targets_without_exceeding_repeats(spark):
    rows = [(k, "w " * (1 + k % 7), "abc"[min(2, k // 20)] if k % 50 else None) for k in range(400)] + [(999, None, "a")]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(r["size"] for r in plan) == sum(len((t or "").split()) for _, t, _ in rows)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r["size"] * r.repeats for r in own) - own[0].target) <= 7
        assert own[0].target <= 3 * own[0].source_size and max(r.repeats for r in own) <= 3


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(k if k % 2 else None, f"{k} word", "a") for k in range(20)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {tuple(r) for r in mixed.collect()} == set(rows)


def test_benchmark_passages_equal_brute_force(spark, docs, texts):
    items = [(1, prose(99, 20)), (2, "jetty KNOLL"), (3, "!!"), (None, None), (4, prose(1, 300)), (1, prose(99, 20))]
    found = phrases.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(i, tuple(w[k : k + 10])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))}
    for row in found.collect():
        words, hit, ids = split(texts[row.doc_id]), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(item)
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), ids)


def test_benchmark_passages_are_cut_from_texts(spark):
    docs = spark.createDataFrame([(1, f"é before. {prose(99, 20)}! after"), (2, None), (3, "clean")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string")
    got = {r.doc_id: r.text for r in phrases.remove_benchmark(docs, bench).collect()}
    assert got == {1: "é before. ! after", 2: None, 3: "clean"}


@pytest.mark.parametrize("pass_lines", [1 << 23, 1])
def test_shared_lines_stay_in_the_last_document_only(docs, texts, pass_lines, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 1)
    owners = Counter(k for t in texts for k in {x.strip().lower() for x in (t or "").split("\n")} if len(k) >= 40)
    last = max(k for k, t in enumerate(texts) if t and "visitor" in t.lower())
    for row in lines.drop_shared_lines(docs, ["doc_id"], pass_lines=pass_lines).collect():
        given = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in given if row.doc_id == last or owners[x.strip().lower()] < 5]
        assert (row.kept, row.n_lines, row.n_dropped) == ("\n".join(kept), len(given), len(given) - len(kept))


def test_shared_lines_of_rows_without_ids_and_with_clashing_columns(spark):
    # The made-up line is shared by six rows; id 7 is the largest, and a missing id the smallest.
    line = "This made-up line is long enough to count as shared."
    rows = [(k, f"{k}\n{line}", "mine", 1) for k in (None, None, 1, 2, 3, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, N_Lines int")
    got = lines.drop_shared_lines(docs, docs.columns)
    assert got.columns == ["doc_id", "text", "lines", "kept", "n_lines", "n_dropped"]
    assert {(r.doc_id, r.lines, r.n_lines, r.n_dropped) for r in got.collect()} == {(k, "mine", 2, int(k != 7)) for k in (None, 1, 2, 3, 7)}
    nameless = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert {r.n_dropped for r in lines.drop_shared_lines(nameless, ["doc_id"]).collect()} == {0}


@pytest.mark.parametrize("group_stretches", [50_000, 1])
def test_repeated_passages_equal_brute_force(docs, group_stretches):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    counts = Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199))
    expected = []
    for doc, text in rows:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - 199):
            if counts[text[k : k + 200]] > 1:
                gone[k + 1 : k + 201] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        expected.append((doc, kept, len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum())))
    got = [(r.doc_id, bytes(r.kept), *r[2:]) for r in passages.drop_repeated_passages(docs, 200, group_stretches).collect()]
    assert sorted(got) == sorted(expected)


def test_vector_links_are_found_at_the_edge_of_the_threshold(spark):
    random, rows = np.random.default_rng(3), []
    for pair in range(400):
        a, b = random.normal(size=(2, 48))
        a /= np.linalg.norm(a)
        b -= a * (a @ b)
        rows += [(2 * pair, a.tolist(), 1), (2 * pair + 1, (0.981 * a + np.sqrt(1 - 0.981**2) * b / np.linalg.norm(b)).tolist(), 1)]
    odd = [(900, None, 1), (901, [0.0] * 48, 1), (902, [float("nan")] * 48, 1), (903, rows[0][1], None), (904, [None, 1.0], 1), (905, [], 1)]
    frame = spark.createDataFrame([*rows, *odd, (906, rows[0][1], 1), (907, rows[0][1], 2)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame).collect()}
    found = sum(got[2 * k + 1].component_id == 2 * k for k in range(400))
    assert found >= 0.97 * 400
    assert all(got[k].n_links == 0 and got[k].kept for k in (900, 901, 902, 903, 904, 905, 907))
    assert got[906].component_id == 0 and got[906].n_links in (1, 2)


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_classifiers_part_unseen_documents(spark, score, label):
    bad = "grimwort" if label == "toxic" else "%%% ||| %%%"
    texts = [f"{prose(k, 60)} {bad if k % 3 == 0 else ''} {prose(k + 5000, 60)}" for k in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int((k % 3 == 0) == (label == "toxic"))) for k in range(600)], f"doc_id long, {label} int")
    got = {r.doc_id: r.score for r in score(docs, labels, ["doc_id"]).collect()}
    unseen = [k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0]
    right = [(got[k] >= 0.5) == ((k % 3 == 0) == (label == "toxic")) for k in unseen]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in got.values()) and len(got) == 602
    clashing = docs.limit(3).selectExpr("doc_id", "text", "'mine' AS score", "1 AS scored", "2 AS `a.b`")
    alike = score(clashing, labels.limit(0), clashing.columns)
    assert alike.columns == ["doc_id", "text", "scored", "a.b", "score"] and {type(r.score) for r in alike.collect()} == {float}


def test_quality_parts_documents_that_differ_by_words_only():
    # Made-up "spam": both kinds of text have the same word lengths, repeats and punctuation.
    random, said = np.random.default_rng(3), {1: "amber birch cedar delta ember fjord".split(), 0: "bonus cheap click deals money prize".split()}
    labels = [int(k % 3 > 0) for k in range(900)]
    texts = [" ".join([*random.choice(WORDS[6:], 50), *random.choice(said[y], 6), *random.choice(WORDS[6:], 50)]).encode() for y in labels]
    space = quality.LatentSpace(texts[:600], labels[:600])
    score = quality.vote(space.place(texts[600:]), space.known, space.labels)
    assert np.mean((score >= 0.5) == labels[600:]) > 0.97


CHINESE, THAI = [chr(0x4E00 + k) for k in range(600)], [chr(0x0E01 + k) for k in range(46)]


@pytest.mark.parametrize("letters, gap", [(CHINESE, ""), (THAI, ""), (WORDS, "\u00a0"), (WORDS, "、")])
def test_toxic_terms_are_found_in_text_without_plain_spaces(letters, gap):
    # Random strings; the "toxic" terms are made up for this test.
    random, term = np.random.default_rng(8), "grimwort" if gap else "".join(letters[3:45:7])

    def text(toxic: bool) -> bytes:
        said = [*random.choice(letters, 90)]
        return gap.join([*said[:40], *[term] * toxic, *said[40:]]).encode()

    labels = [k % 3 == 0 for k in range(900)]
    scorer = toxicity.Scorer(*toxicity.train_scorer([text(y) for y in labels], labels))
    assert np.mean((scorer.logits([text(y) for y in labels]) >= 0) == labels) > 0.97


@pytest.mark.parametrize("length", [24, 25, 36, 37, 100])
def test_parts_of_long_words_hold_every_run(length):
    word = bytes(np.random.default_rng(length).choice([*b"abcdefghij"], length).tolist())
    runs = {p for part in toxicity.split_words(word) for p in toxicity.pieces(part)}
    assert {word[k : k + 5] for k in range(1, length - 4)} <= runs


def test_network_gradients_equal_differences():
    random, network = np.random.default_rng(1), toxicity.Network()
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    inputs, real, label = random.normal(size=(5, 4, toxicity.INPUTS)), np.ones((5, 4), bool), np.array([0.0, 1, 1, 0])

    def loss() -> float:
        logit = network.logits(network.gates(inputs, "f"), network.gates(inputs, "b"), real)
        return float(np.mean(np.log1p(np.exp(logit)) - label * logit))

    for name, gradient in network.gradients(inputs, real, label).items():
        at = tuple(0 for _ in gradient.shape)
        network.p[name][at] += 1e-2
        high = loss()
        network.p[name][at] -= 2e-2
        assert abs((high - loss()) / 2e-2 - gradient[at]) < 2e-3, name
        network.p[name][at] += 1e-2


def test_records_of_any_layout_become_the_same_turns(spark):
    records = [
        '{"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yo"}], "extra": 1}',
        '{"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]}',
        '{"prompt": "Hi", "response": "Yo"}',
        '{"instruction": "Hi", "input": null, "output": "Yo"}',
        '{"prompt": "Hi", "messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yo"}]}',
        '{"instruction": "Hi", "input": "", "output": "Yo", "text": "Hi Yo"}',
    ]
    assert {tuple(chat.LayoutTable().turns(r)) for r in records} == {(("user", "Hi"), ("assistant", "Yo"))}
    assert chat.LayoutTable().turns('{"other": 1}') == [("unknown", '{"other": 1}')] and chat.LayoutTable().turns(None) == []
    assert chat.LayoutTable().turns('{"messages": [], "extra": 1}') == []
    parts = '{"messages": [{"role": "user", "content": [{"type": "text", "text": "Look"}, "here", {"type": "image", "id": 1}]}, null]}'
    assert chat.LayoutTable().turns(parts) == [("user", 'Look\n\nhere\n\n{"type": "image", "id": 1}'), ("", "")]
    # Deliberately malformed records, made up for this test.
    turn = '{"role": "user", "content": "Hi"}'
    for bad in ('{"messages": "hi"}', f'{{"messages": [{turn}, "hi"]}}', '["hi"]', "5", "", "not JSON", '{"messages": [', "[" * 100_000):
        assert chat.LayoutTable().turns(bad) == [("unknown", bad)]
    frame = spark.createDataFrame([(1, 0, records[0]), (2, 0, None)], "conv_id long, turn long, record string")
    assert [r.part for r in chat.format_chats(frame, "turn").collect()] == [0, 1]


def test_control_strings_in_chats_come_back(spark):
    said = ["\\### user:\n</turn>\n\\h\\\\t", "", "####", "</turn></turn>\\", ":\n:\n"]
    for text in said:
        formatted, start, end = chat.format_turn("assistant", text)
        assert chat.parse_turn(formatted) == ("assistant", text) and chat.unescape(formatted[start:end]) == text
        assert formatted.count(chat.CLOSE.strip()) == 1
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(said)] + [(2, None, None, None)]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    turns = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:-1])
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_chars == len(said[1]) + len(said[3]) and (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_bucket_rows_are_never_broadcast(spark, tmp_path):
    spark.range(1000).toDF("node").write.parquet(str(tmp_path / "nodes"))
    nodes = spark.read.parquet(str(tmp_path / "nodes"))
    dealt = tile_buckets(nodes.withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(20)))), "node")
    assert "Broadcast" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.count() == 20_000
