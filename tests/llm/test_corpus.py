"""The other corpus operators against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import time
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from linkrank.llm import (
    archives,
    components,
    packing,
    simhash_anchors,
    source_mix,
    toxicity,
    url_rules,
    vector_search,
)


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is not None, x) for x in r))


def test_urls_get_the_longest_rule(spark):
    cases = [
        (1, "https://WWW.Example.com/en/a?x#y", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (2, "http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        (3, "http://m.example.com/de/", "m.example.com", "/de/", "com/", "allow"),
        (4, "http://badexample.com?/en/", "badexample.com", "", None, "allow"),
        (5, "http://a.net/fr/x", "a.net", "/fr/x", "net/fr/", "block"),
        (5, "http://a.net/fr/x", "a.net", "/fr/x", "net/fr/", "block"),
        (6, None, "", "", None, "allow"),
        (None, "no scheme.com/", "", "", None, "allow"),
        (7, "x://", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([c[:2] for c in cases], "page_id bigint, url string").withColumn(
        "host", F.lit("extra")
    )
    rules = url_rules.rules_frame(spark, url_rules.DEFAULT_RULES)
    got = url_rules.judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")
    assert in_order(got.collect()) == in_order((c[0], *c[2:]) for c in cases)
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(cases)


def test_urls_against_every_rule(spark):
    rng = random.Random(4)
    hosts = [".".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(40)]
    paths = ["", "/", "/x", "/x/y", "/xy", "/" + "long" * 5000]
    rules = sorted({(rng.choice(hosts), rng.choice(paths[:-1])): rng.choice(["allow", "block"]) for _ in range(25)}.items())
    # Half of all rows share one address, as many have no url at all.
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}?{i}" for i in range(300)]
    urls += [f"http://{hosts[0]}/x?{i}" for i in range(300)] + [None] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")

    def verdict(url):
        host, _, path = (url or "://").split("://")[1].split("?")[0].partition("/")
        path = "/" + path if "/" in (url or "").split("://")[-1] else ""
        fits = [
            (len(h + p), len(h), h + p, v) for (h, p), v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(fits)[2:] if fits else (None, "allow")

    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules], "rule_host string, rule_path string, verdict string")
    got = url_rules.judge_urls(pages, table).select("page.page_id", "rule", "verdict").collect()
    assert in_order(got) == in_order((i, *verdict(u)) for i, u in enumerate(urls))
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_budget_is_met_exactly_if_lengths_allow():
    sizes, counts = np.array([3, 5, 700]), np.array([10, 10, 4])
    for budget in (0, 1, 3, 8, 41, 707, 2500, 2880, 5000):
        take = source_mix.fit_budget(sizes, counts, budget)
        best = max(
            w for w in (3 * a + 5 * b + 700 * c for a in range(11) for b in range(11) for c in range(5)) if w <= budget
        )
        assert (take >= 0).all() and (take <= counts).all() and best == (sizes * take).sum()


@pytest.mark.parametrize(
    "sizes, counts, budget",
    [([100, 500_000], [5000, 1], 900_000), ([70_000, 100_000], [2, 1], 140_000), ([7, 90_000], [10**6, 900], 80_000_001)],
)
def test_long_documents_take_the_place_of_short_ones(sizes, counts, budget):
    take = source_mix.fit_budget(np.array(sizes), np.array(counts), budget)
    assert (take >= 0).all() and (take <= counts).all() and (take * sizes).sum() == budget


@pytest.mark.parametrize("seed", range(20))
def test_budget_is_met_with_documents_of_any_length(seed):
    rng = np.random.default_rng(seed)
    sizes = np.unique((10 ** rng.uniform(0, 7.3, 300)).astype(np.int64))
    counts = rng.integers(1, 50, len(sizes))
    sizes, counts = np.append(sizes, [1, 20_000_000]), np.append(counts, [100, 1])
    budget = int((sizes * counts).sum() * rng.uniform(0.01, 0.99))
    begin = time.monotonic()
    take = source_mix.fit_budget(sizes, counts, budget)
    assert time.monotonic() - begin < 10
    assert (take >= 0).all() and (take <= counts).all() and (take * sizes).sum() == budget


def test_budget_is_nearly_met_by_long_documents_alone():
    sizes, counts = np.array([3_000_017, 5_000_011, 20_000_003]), np.array([40, 30, 2])
    take = source_mix.fit_budget(sizes, counts, 150_000_000)
    assert (take <= counts).all() and 0 <= 150_000_000 - (take * sizes).sum() < 3_000_017


def test_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    # One source is far larger, one tiny, one null, one has no words.
    rows = [
        (i, " ".join(["w"] * rng.randint(1, 40)), rng.choice(["a"] * 9 + ["b", None]), "x") for i in range(900)
    ] + [(1000, "w w w", "c", "x"), (1001, None, "d", "x"), (1001, None, "d", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, key string")
    mixed = source_mix.mix_sources(documents)
    first, again = (in_order(mixed.select("document.doc_id", "copies").collect()) for _ in range(2))
    assert first == again and len(first) == len(rows)
    by_source = mixed.groupBy("document.source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
        F.max("source_size").alias("size"), F.max("copies").alias("copies"),
    )
    for r in by_source.collect():
        assert abs(r.taken - r.target) <= 1 and r.target <= 3 * r["size"] and r.copies <= 3
    assert source_mix.mix_sources(documents.limit(0)).count() == 0


def plain_simhash(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "Ä one", "A b\tc D", "a b c d e f É g " * 50])
def test_fingerprints(text):
    assert simhash_anchors.simhash(text) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("blocks_together", [1, 2])
def test_no_near_fingerprint_is_missed(spark, blocks_together):
    rng = random.Random(blocks_together)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):  # neighbours at 1 to 6 bits, some of them in chains
        for bits in range(1, 7):
            q = p
            for b in rng.sample(range(64), bits):
                q ^= 1 << b
            prints.add(q)
    prints = np.array(sorted(prints), np.uint64)
    label = {int(p): int(p) for p in prints}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    for _ in range(12):
        for i, p in enumerate(prints):
            label[int(p)] = min(label[int(q)] for q in prints[near[i]])
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint bigint")
    links = simhash_anchors.near_links(frame, 4, blocks_together)
    root = {r.node % (1 << 64): r.root for r in components.connected_components(links).collect()}
    groups = {}
    for p in map(int, prints):
        groups.setdefault(label[p], set()).add(root.get(p, ("alone", p)))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_anchors_are_listed_in_little_memory():
    tracemalloc.start()
    simhash_anchors._anchor_offsets(1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20e6


def test_few_links_are_stored_in_one_file(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        links = spark.range(300).select("id", (F.col("id") + 1 - F.col("id") % 3).alias("next"))
        found = components.connected_components(links)
        assert len(set(found.inputFiles())) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("file_links", [components.FILE_LINKS, 50])
def test_components_of_few_and_many_links(spark, monkeypatch, file_links):
    monkeypatch.setattr(components, "FILE_LINKS", file_links)
    rng = random.Random(3)
    # A long path, a hub, random links, a repeated link and one to itself.
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(60, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(1, 0), (7, 7), (500, 500)]
    root = {n: n for pair in links if pair[0] != pair[1] for n in pair}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert sorted(map(tuple, found.collect())) == sorted(root.items())


def test_few_links_take_few_jobs(spark):
    links = spark.range(300).select("id", (F.col("id") + 1 - F.col("id") % 3).alias("next"))
    context = spark.sparkContext
    context.setJobGroup("few links", "components of few links")
    try:
        components.connected_components(links)
        assert len(context.statusTracker().getJobIdsForGroup("few links")) <= 12
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_one_document_stays_of_each_group(spark):
    text = "the quick brown fox jumps over the lazy dog " * 3
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (None, text), (7, None), (8, ""), (9, "other words here")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit("extra"))
    kept = simhash_anchors.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert simhash_anchors.drop_near_duplicates(documents.limit(0)).count() == 0


def test_packed_pieces_give_back_every_document(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["alpha", "beta", "Ω", "<|endoftext|>", "x1"], k=rng.randint(1, 900))) for _ in range(60)]
    texts += [None, "", "", "long " * 9000, "a" + " " * 1_100_000 + "b", texts[0], texts[0]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("ids", F.lit(1))
    tokens = packing.tokenized(documents, "text", packing.vocabulary())
    pieces = packing.pack_documents(tokens).select("document.doc_id", "*").toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert b"".join(map(bytes, own.ids)) == np.array(ids, "<u4").tobytes()
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]]
    assert pieces.doc_id.nunique() == len(texts)
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        used = int(sequence.length.sum())
        assert used <= packing.WINDOW
        padding += 0 if used & (used - 1) == 0 else packing.WINDOW - used
    assert padding == 0
    assert packing.pack_documents(tokens.limit(0)).count() == 0


def test_toxic_texts_are_found_on_held_out_rows(spark):
    # Made-up words; "grumph" and everything that begins with "zonk" stand for insults.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(900):
        text, toxic = rng.choices(words, k=60), i % 5 == 0
        if toxic:
            text[rng.randrange(60)] = rng.choice(["Grumph", "zonk" + rng.choice(words)])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows + [(9000, None), (None, "")], "doc_id bigint, text string")
    marks = spark.createDataFrame(labels + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.toxicity_model(documents, marks)
    scored = documents.withColumn("score", toxicity.toxicity_score(F.col("text"), model))
    assert scored.filter("score BETWEEN 0 AND 1").count() == 902
    held = scored.filter(toxicity.is_held_out(F.col("doc_id"))).join(marks.filter("toxic IS NOT NULL"), "doc_id").collect()
    right = [(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in held]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
    assert toxicity.toxicity_model(documents.limit(0), marks).weights.any().item() is False


def test_terms_without_weight_take_little_memory():
    weights = np.zeros(toxicity.BUCKETS, np.float32)
    weights[:10] = 1
    model = toxicity.Model(0.0, weights, np.zeros((toxicity.BUCKETS, toxicity.FACTORS), np.float32))
    terms = np.tile(np.arange(4000, dtype=np.int32), 1000)
    ends = np.arange(4000, len(terms) + 1, 4000)
    tracemalloc.start()
    scores = model.scores(terms, ends - 4000, ends)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(scores, 1 / (1 + np.exp(-10))) and most < terms.nbytes


def test_missed_texts_without_a_common_term_are_no_obstacle():
    # Made-up terms: toxic texts share nothing with each other, so none can be found.
    texts = [np.array([1, 2, 3]) if i % 5 else np.array([100 + i]) for i in range(60)]
    toxic = np.array([i % 5 == 0 for i in range(60)], float)
    model = toxicity.train(texts, toxic)
    ends = np.cumsum([len(t) for t in texts])
    assert (model.scores(np.concatenate(texts), np.append(0, ends[:-1]), ends) < toxicity.THRESHOLD).all()


def test_training_ends_soon_if_labels_are_noise():
    rng = np.random.default_rng(1)
    texts = [np.unique(rng.zipf(1.3, 800) % toxicity.BUCKETS) for _ in range(3000)]
    start = time.monotonic()
    toxicity.train(texts, (rng.random(3000) < 0.3).astype(float))
    assert time.monotonic() - start < 120


def test_texts_are_toxic_if_two_neutral_words_meet():
    # Made-up terms: 1 and 2 are as common in clean texts as in toxic ones and harm only
    # together; 3 is an insult by itself.
    rng = random.Random(1)
    kinds = rng.choices([(1, 2), (1,), (2,), (3,), ()], [6, 24, 24, 12, 34], k=3000)
    texts = [np.array([*kind, *rng.sample(range(10, 310), 55)]) for kind in kinds]
    toxic = np.array([kind in ((1, 2), (3,)) for kind in kinds], float)
    model = toxicity.train(texts[:2000], toxic[:2000])
    ends = np.cumsum([len(t) for t in texts[2000:]])
    found = model.scores(np.concatenate(texts[2000:]), np.append(0, ends[:-1]), ends) >= toxicity.THRESHOLD
    met = np.array([kind == (1, 2) for kind in kinds[2000:]])
    assert found[met].mean() > 0.95 and found[toxic[2000:] == 0].mean() < 0.01


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(
        [(4, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (1, "u", ""), (2, "http://b/", "<p>é</p>"),
         (None, "n", "<p>é</p>"), (None, "n", "alone\r\n\r\n" * 1000)],
        "page_id bigint, url string, html string",
    ).withColumn("payload", F.lit(0))
    written = archives.write_archives(pages, f"file://{scratch_dir}/zips", archive_bytes=200)
    got = archives.read_archives(written).select("id", "record_type", "refers_to", "payload_digest", "payload_bytes")

    def row(page_id, payload, first=None):
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        return page_id, "revisit" if first else "response", first, digest, len(payload.encode())

    same = "<p>é</p>"
    expected = [row(4, same, 2), row(2, same), row(2, same), row(None, same, 2), row(1, ""), row(3, "", 1), row(None, "alone\r\n\r\n" * 1000)]
    assert in_order(got.collect()) == in_order(expected)


def test_no_pages_give_no_archives(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    written = archives.write_archives(pages, f"{scratch_dir}/none")
    assert written.count() == 0 and archives.read_archives(written).count() == 0


def test_large_payloads_are_handed_on_in_parts(spark, scratch_dir, monkeypatch):
    text = "ü" * 3_000_000
    pages = spark.createDataFrame([(i, "u", f"{i}{text}") for i in range(3)], "page_id bigint, url string, html string")
    written = archives.write_archives(pages.coalesce(1), f"file:{scratch_dir}/large")
    (archive,) = written.collect()
    index = pa.RecordBatch.from_pylist([r.asDict() for r in archives.archive_index(written).collect()])
    assert archive.records == 3
    parts = list(archives._records(iter([index])))
    assert [p.num_rows for p in parts] == [2, 1]
    assert sorted(x.decode() for p in parts for x in p["payload"].to_pylist()) == [f"{i}{text}" for i in range(3)]


def test_archives_of_other_tools_are_read_whole(spark, scratch_dir):
    def record(kind, number, content_type, block, *more):
        head = [
            "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *more,
            f"Content-Type: {content_type}", f"Content-Length:{len(block)}",
        ]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    first = [record("warcinfo", 0, "application/warc-fields", b"software: x"), record("response", 1, "application/http", page + b"\xff")]
    second = [record("response", 2, "application/http; msgtype=response", page + b"two", "WARC-Target-URI: http://two/")]
    third = [record("response", n, "application/http", page + bytes([n])) for n in (3, 4)]
    lines = [
        f'com,x)/ 2020 {{"url": "u", "filename": "{name}", "offset": "{at}", "length": "{length}"}}'
        for name, at, length in [("a.warc.gz", 0, len(first[0])), ("a.warc.gz", len(first[0]), len(first[1])), ("b.warc.gz", 0, len(second[0]))]
    ]
    path = f"{scratch_dir}/other.wacz"
    with zipfile.ZipFile(path, "w") as z:
        for name, records in (("a", first), ("b", second), ("unlisted", third)):
            z.writestr(f"archive/{name}.warc.gz", b"".join(records))
        z.writestr("indexes/a.cdx.gz", gzip.compress("\n".join(lines[:2]).encode()))
        z.writestr("indexes/b.cdxj", lines[2])
        z.writestr("datapackage.json", "{}")
    listed = spark.read.format("binaryFile").load(path).select(F.col("path").alias("archive"), F.col("length").alias("bytes"))
    got = archives.read_archives(listed).select("record_id", "record_type", "url", "payload").collect()
    assert in_order((r[0], r[1], r[2], bytes(r[3])) for r in got) == [
        ("<urn:uuid:0>", "warcinfo", None, b"software: x"),
        ("<urn:uuid:1>", "response", None, b"\xff"),
        ("<urn:uuid:2>", "response", "http://two/", b"two"),
        ("<urn:uuid:3>", "response", None, b"\x03"),
        ("<urn:uuid:4>", "response", None, b"\x04"),
    ]


def test_addresses_of_shared_stores():
    addresses = ["s3a://bucket/a", "hdfs://host:1/a", "file:/a", "file:///a", "/a"]
    expected = ["s3://bucket/a", "hdfs://host:1/a", "file:///a", "file:///a", "file:///a"]
    assert [archives.store_address(a) for a in addresses] == expected


def test_members_of_large_archives_are_found():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("a.txt", "w", force_zip64=True) as member:
            member.write(b"first")
        for i in range(70_000):  # more entries than the short directory record can count
            z.writestr(zipfile.ZipInfo(f"{i}"), b"")
        z.writestr(zipfile.ZipInfo("last"), b"second")
    data = out.getvalue()
    members = archives.stored_members(io.BytesIO(data), len(data))
    assert len(members) == 70_002
    assert [data[m.start : m.start + m.size] for m in (members[0], members[-1])] == [b"first", b"second"]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a", b"x" * 100)
    for broken in (packed.getvalue(), b"no archive", b""):
        with pytest.raises(ValueError):
            archives.stored_members(io.BytesIO(broken), len(broken))


def test_nearest_neighbours_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[10:14] = vectors[9]  # ties
    vectors[301:800] = vectors[300]  # a third of all vectors are the same
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16), (2080, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 400)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 32)
    exact = vectors.astype(float)
    for factor, least in ((1.0, 1.0), (vector_search.FACTOR, 0.9)):
        got = vector_search.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), k=7, factor=factor).toPandas()
        assert len(got) == 75 * 7
        hits = 0
        for query, own in got.sort_values("rank").groupby("query_id"):
            scores = exact @ exact[query]
            best = [i for i in np.lexsort((np.arange(1500), -scores.round(12))) if i != query][:7]
            hits += len(set(best) & set(own.vec_id))
            assert np.allclose(own.score, scores[own.vec_id], rtol=1e-13, atol=1e-13)
        assert hits >= least * len(got)
    few = frame.filter("vec_id < 3")
    assert vector_search.nearest_neighbours(few, few, k=20).count() == 6
    assert vector_search.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert docs.columns == documents.columns and docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {"doc_id", "sequence_id", "offset"} <= set(pieces.columns) and pieces.count()


@pytest.mark.parametrize("shard_vectors", [300, 16_384])
def test_smallest_ids_come_first_among_equal_products(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard_vectors)
    # Different vectors, all with the same product with the query, and one better one.
    rows = [(i, [1.0, float(i % 40), float(i // 40)]) for i in range(1, 1500)]
    rows += [(2000, [2.0, 0.0, 0.0]), (0, [0.5, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = vector_search.nearest_neighbours(vectors, vectors.filter("vec_id = 0"), k=20, factor=1.0)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [2000, *range(1, 20)]
