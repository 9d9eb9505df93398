"""Each operator against a plain version of itself, on small rows with odd ones among them."""

import base64
import hashlib
import json
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from thermocast.llm import decontamination, embeddings, lines, mixing, passages, personal_data, simhash, tokens, toxicity, warc
from thermocast.llm.components import connected_components
from thermocast.llm.words import find_words
from thermocast.llm.workspace import Workspace

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
LONG = " ".join(f"word{k % 97} number{k * k % 31}" for k in range(4000))
COPIED = "The quick brown fox jumps over the lazy dog while seventeen grey herons watch from the far side of the river."
TEXTS = [
    "First line here\nShared licence line\nend", "Second text\n  shared LICENCE line \nshort\nshort", "Shared licence line", None, "", "\n\n",
    "Ärger und Öl\nÄRGER UND ÖL IM FLUSS\närger und öl im fluss", LONG, LONG, LONG + " more", COPIED, "Before it. " + COPIED + " After it.",
    COPIED + COPIED, "x" * 500, "one two three four five six seven eight nine ten eleven", "ONE, two; three-four five six seven eight nine ten!",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use inside or return."""
    rows = [(k, text, None if k % 5 == 4 else f"s{k % 3}", -1, "kept") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long, row string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shared_lines_stay_in_the_first_document_alone(docs, empty):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = {}
    for doc, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    got = by_id(lines.drop_shared_lines(docs))
    for doc, text in enumerate(TEXTS):
        old = (text or "").split("\n")
        kept = [x for x in old if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        assert (got[doc]["text"], got[doc]["n_lines"], got[doc]["n_dropped"]) == ("\n".join(kept), len(old), len(old) - len(kept))
        assert got[doc]["row"] == "kept"
    assert lines.drop_shared_lines(empty).count() == 0


def test_rows_that_repeat_an_id_are_cut_each_by_its_own_text(spark):
    rows = [(1, "a line of some length\nrest"), (2, "a line of some length"), (2, "other text\na line of some length"), (None, "a line of some length")]
    got = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, rows[3][1]), (1, rows[0][1]), (2, ""), (2, "other text")]


def test_fingerprints_and_groups_match_a_plain_version(docs, empty):
    def print_of(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(text) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in group:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(simhash.near_duplicates(docs))
    assert [(got[k]["print"] % 2 ** 64, got[k]["component_id"]) for k in range(len(TEXTS))] == list(zip(prints, group))
    assert simhash.near_duplicates(empty).count() == 0


def test_every_pair_within_the_distance_shares_a_key(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 1 << 62, 40)]
    near = [x ^ sum(1 << int(b) for b in rng.choice(62, k % 4, replace=False)) for x in base for k in range(20)]
    prints = sorted(set(base + near + [base[0] ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)]))
    frame = spark.createDataFrame([(p, k) for k, p in enumerate(prints)], "print long, node long")
    keyed = frame.select("node", "print", simhash.segment_keys(3).alias("k")).select("k.*", "print", "node").collect()
    share = {}
    for row in keyed:
        share.setdefault((row["place"], row["bits"]), set()).add(row["node"])
    met = {(a, b) for nodes in share.values() for a in nodes for b in nodes}
    values = np.array(prints, np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    assert all((a, b) in met for a, b in near_pairs.tolist())


def test_components_are_named_by_their_smallest_node(spark):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 150)] + [(7, 7), (149, 200)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links, Workspace(spark, "test")).collect()}
    assert got == {k: 1 for k in range(1, 61)} | {k: 100 for k in [*range(100, 150), 200]}
    assert connected_components(links.limit(0), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages_are_found_in_one_block_or_several(spark, docs, empty, block_bytes):
    bench = [(1, TEXTS[14]), (2, "short item"), (None, "lazy dog"), (3, None), (4, "?!"), (5, "quick BROWN fox")]
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    got = by_id(decontamination.find_passages(docs, benchmark, block_bytes=block_bytes))
    for doc, text in enumerate(TEXTS):
        own, hit, items = words(text), set(), set()
        for item, asked in bench:
            asked = words(asked)
            size = min(10, len(asked))
            for k in range(len(asked) - size + 1) if asked else ():
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == asked[k:k + size]:
                        hit.update(range(at, at + size))
                        items.update([] if item is None else [str(item)])
        runs = got[doc]["hit_runs"]
        assert {k for a, b in zip(runs[::2], runs[1::2]) for k in range(a, b)} == hit
        assert (got[doc]["n_words"], got[doc]["items"]) == (len(own), sorted(items))
    assert decontamination.find_passages(empty, benchmark.limit(0)).count() == 0


def test_passages_go_where_they_occur_again(docs, empty):
    seen = set()
    got = by_id(passages.drop_repeated_passages(docs))
    for doc, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert got[doc]["kept"] == bytes(b for b, g in zip(data, gone) if not g)
        assert got[doc]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert passages.drop_repeated_passages(empty).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(docs, empty):
    rows = mixing.mix_totals(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    total = sum(len((t or "").split()) for t in TEXTS)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(total)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(str, mixing.mix_totals(docs.repartition(5)).collect())) == sorted(map(str, rows))
    assert mixing.mix_totals(empty).count() == 0


def test_toxic_passages_are_learned_and_found(spark, empty):
    """The texts are made up; "grumbol" and "snarfle" stand for insults."""
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for doc in range(400):
        text = list(rng.choice(words, 80))
        if doc % 5 == 0:
            text[30:30] = ["you", "grumbol", "snarfle"]
        rows.append((doc, " ".join(text), int(doc % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    got = by_id(toxicity.score_toxicity(table, model))
    assert all((got[d]["toxicity"] >= toxicity.REJECT) == bool(t) for d, _, t in rows[300:])
    assert all(p["first"] <= 32 <= p["last"] + 1 for p in got[300]["toxic_passages"])
    assert toxicity.score_toxicity(empty, model).count() == 0
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r["toxicity"] < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.fit_toxicity(table, table.where("toxic = 0")).slope == 0


def test_maximal_runs_match_the_recursive_definition():
    """The best run, then the best on either side of it, and so on; a word that gains counts once in a run."""
    def best_runs(scores, names, low, high):
        def total(a, b):
            return sum(x for x in scores[a:b] if x <= 0) + sum({n: x for n, x in zip(names[a:b], scores[a:b]) if x > 0}.values())

        sums = [(round(total(a, b), 9), -b, a) for a in range(low, high) for b in range(a + 1, high + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, b, a = max(sums)  # of equal runs, the one that ends first and starts last
        b = -b
        return best_runs(scores, names, low, a) + [(a, b - 1, total(a, b))] + best_runs(scores, names, b, high)

    rng = np.random.default_rng(1)
    for k in range(300):
        names = np.arange(14) if k < 100 else rng.integers(0, 7, 14)
        scores = rng.normal(-0.2, 1, 14)[names]
        gains = np.flatnonzero(scores > 0)
        found = toxicity.maximal_runs(gains, names[gains], scores[gains], np.concatenate(([0], np.cumsum(np.minimum(scores, 0)))))
        true = best_runs(scores.tolist(), names.tolist(), 0, len(scores))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in true]
        assert [s for *_, s in found] == pytest.approx([s for *_, s in true])


def test_insults_count_again_in_a_later_passage():
    """The words are made up; "grumbol" and the others stand for insults."""
    insults = ["grumbol", "snarfle", "dribnok", "quazzit"]
    calm = ["calm"] * 200
    text = " ".join([w for insult in insults for w in [insult, *calm]] + insults + calm + insults)
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.CELL_BITS, np.float32))
    model.weights[toxicity.cells(find_words([" ".join(insults).encode()]))] = 3
    runs = next(model.passages(find_words([text.encode()])))
    assert [(a, b) for a, b, score in runs if score > 11] == [(804, 807), (1008, 1011)]


def test_token_counts_match_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    got = by_id(tokens.count_tokens(docs, file))
    assert [got[k]["n_tokens"] for k in range(len(TEXTS))] == [len(plain.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert tokens.count_tokens(empty, file).count() == 0
    counts = tokens.TokenCounts(plain, tokens.whole_tokens(plain))
    rng = np.random.default_rng(2)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", "　", "the", "'s", "ß", "½", "...", "<|endoftext|>", "中文", "🙂", "12", "-"]
    for _ in range(2000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        assert counts.count(text) == len(plain.encode(text, add_special_tokens=False).ids), repr(text)


def test_personal_data_by_pattern_and_by_tagger(spark, empty):
    """All addresses, numbers and keys are made up."""
    text = 'Ask a.b@example.com or 192.0.2.7, not 300.1.1.1; card 4111 1111 1111 1111, call +1 (212) 555-0100. token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001122334"'
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words only, in 2019"), (1, text)], "doc_id long, text string")
    got = personal_data.find_personal_data(rows).collect()
    spans = [[(s["kind"], text[s["start"]:s["end"]]) for s in r["personal_data"]] for r in got]
    fixed = [("email", "a.b@example.com"), ("ip", "192.0.2.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in got[0]["personal_data"] if s["fixed"]] == fixed
    assert ("secret", "0f1e2d3c4b5a69788796a5b4c3d2e1f001122334") in spans[0]
    assert spans[1:4] == [[], [], []] and spans[4] == spans[0]
    assert personal_data.find_personal_data(empty).count() == 0


def test_archives_come_back_as_they_went(spark, tmp_dir):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "<p>ü\r\n\r\n</p>" * 5000]
    pages = spark.createDataFrame([(k, f"http://x.example/{k}" if k else None, h, "x") for k, h in enumerate(html)], "page_id long, url string, html string, payload string")
    path = f"{tmp_dir}/archives"
    warc.write_archives(warc.page_records(pages, Workspace(spark, "test")), path)
    got = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    for k, text in enumerate(html):
        row, data = got[f"<urn:page:{k}>"], (text or "").encode()
        first = next(i for i, h in enumerate(html) if (h or "") == (text or ""))
        assert row["record_type"] == ("response" if first == k else "revisit")
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["payload_bytes"], row["payload"]) == (len(data), bytearray(data) if first == k else None)
        assert row["refers_to"] == (None if first == k else f"<urn:page:{first}>")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        again = warc.read_archives(spark, path).where("record_type = 'revisit' AND target_uri LIKE 'http://x.example/%'")
        assert {r["refers_to"] for r in again.collect()} == {"<urn:page:0>", "<urn:page:3>"}
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    with open(f"{path}/{warc.COMMITTED}") as file:
        assert json.load(file)


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = [v + rng.normal(scale=0.12, size=16) for v in base for _ in range(12)] + [base[0]] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = [(k, [float(x) for x in v]) for k, v in enumerate(rows)] + [(10_000 + k, v) for k, v in enumerate(odd)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embeddings.near_vectors(frame).collect()}
    unit = embeddings.unit(np.array(rows, np.float32))
    near = unit @ unit.T >= 0.9
    true = near.sum(axis=1) - 1
    found = np.array([got[k]["n_links"] for k in range(len(rows))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[k]["kept"] == (got[k]["component_id"] == k) for k in range(len(rows)))
    assert all((got[10_000 + k]["n_links"], got[10_000 + k]["component_id"]) == (0, 10_000 + k) for k in range(len(odd)))
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_large_clusters_of_near_vectors_are_all_linked(spark):
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.normal(size=(14, 32)), 100, axis=0) + rng.normal(scale=0.1, size=(1400, 32))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embeddings.near_vectors(frame).collect()}
    unit = embeddings.unit(rows)
    assert [got[k]["n_links"] for k in range(1400)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert [got[k]["component_id"] for k in range(1400)] == [k // 100 * 100 for k in range(1400)]


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(6)
    rows = [v.tolist() for size, n in ((16, 40), (24, 12)) for v in np.repeat(rng.normal(size=(n // 2, size)), 2, axis=0) + rng.normal(scale=1e-3, size=(n, size))]
    rows += [[2.0], [2.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embeddings.near_vectors(frame).collect()}
    assert [(got[k]["n_links"], got[k]["component_id"]) for k in range(len(rows))] == [(1, k // 2 * 2) for k in range(len(rows))]


def test_lost_near_vectors_are_noticed(spark, monkeypatch):
    """Only 4 of 204 vectors have links, and every vector gets a shard of its own."""
    rows = np.random.default_rng(7).normal(size=(204, 32))
    rows[200:] = rows[:1] + [[0.01 * k] + [0.0] * 31 for k in range(1, 5)]
    rows[0] = -rows[0]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    deal = embeddings.deal
    monkeypatch.setattr(embeddings, "deal", lambda *args: deal(*args).withColumn("shard", F.col("node").cast("int")))
    with pytest.raises(RuntimeError, match="finds only 0.0%"):
        embeddings.near_vectors(frame)
    found = spark.createDataFrame([(1, 900), (1, 100), (2, 0), (3, 1)], "node long, found long")
    assert embeddings.recall(found, [(1, 1000), (2, 1), (3, 2), (4, 1)]) == pytest.approx(1.5 / 4)
