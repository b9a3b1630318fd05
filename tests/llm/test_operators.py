"""Each operator against a plain version of its rule, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from beatlens.llm import fm_index, html_text, katz, merkle, mixing, packing, quality, sharding, simhash, substrings, warc

WORDS = [f"w{k}" for k in range(40)]


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random texts with copies, near copies, a shared passage, and odd ones: NULL, empty, blank, very long."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=60))
    texts: list[str | None] = [None, "", " \n\t ", "One", "a  b\n c", "é ü x 日本", "x" * 5000, " ".join(rng.choices(WORDS, k=30_000))]
    while len(texts) < n:
        kind, text = rng.random(), " ".join(rng.choices(WORDS, k=rng.randint(1, 120)))
        texts.append(rng.choice(texts) if kind < 0.2 else f"{text}\n{passage} {text}" if kind < 0.4 else text)
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(80)))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators also use themselves."""
    rows = [(k, text, [None, "a", "b"][k % 3], 7, "x", 1) for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, fingerprint string, shard int")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_simhash_groups(docs, texts):
    def bits(text):
        own = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: bits(text) for k, text in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        root = {k: min(root[j] for j in texts if (prints[k] ^ prints[j]).bit_count() <= 3) for k in texts}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (prints[k], root[k]) for k in texts}


@pytest.mark.parametrize("cell_rows", [50_000, 20])
def test_trie_join_links_all_near_fingerprints(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(3)
    values = {rng.getrandbits(48) for _ in range(150)} | {0}
    for value in list(values):
        for _ in range(2):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    unsigned = lambda v: v % (1 << 64)

    def groups(pairs):
        root = {v: v for v in values}
        find = lambda v: v if root[v] == v else find(root[v])
        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {v: find(v) for v in values}

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert groups((unsigned(r.a), unsigned(r.b)) for r in links) == groups(near)


def test_depth_never_shows_hidden_text():
    deep = "<div>" * 300
    assert html_text.page_text(f"{deep}<p hidden>secret</p>seen") == "seen"
    assert html_text.page_text(f"<div hidden>{deep}secret{'</div>' * 300}secret</div>{deep}<b hidden><i>secret</i></b>seen") == "seen"
    assert html_text.page_text("<b>" * 50_000 + "<p>a<br/>" * 50_000).count("a") == 50_000


def test_long_cells_stay_in_their_columns():
    long = "x" * 45
    rows = "".join(f"<tr><td>{cell}<td>y" for cell in (long, "a"))
    assert html_text.page_text(f"<table>{rows}</table>") == f"{long}  y\n{'a'.ljust(45)}  y"


def test_packing_is_a_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, packing.tokenizer_file(), group_tokens=20_000).collect()
    by_doc, by_sequence = {k: [] for k in texts}, {}
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for k, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(by_doc[k], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own).bit_count() == 1


@pytest.mark.parametrize("window", [20, 11])
def test_repeated_windows_are_removed(docs, texts, monkeypatch, window):
    seen, expected = set(), {}
    for k, text in texts.items():
        own = words(text)
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - window + 1):
            passage = tuple(own[at : at + window])
            gone[at : at + window] |= passage in seen
            seen.add(passage)
        expected[k] = (len(own), int(gone.sum()), [w for w, g in zip(own, gone) if not g])
    for common in (2_000, 1):
        monkeypatch.setattr(substrings, "COMMON_ANCHOR", common)
        got = {r.doc_id: (r.n_words, r.n_removed, words(r.kept_text)) for r in substrings.remove_repeats(docs, window).collect()}
        assert got == expected


def test_phrases_repeated_inside_one_document_are_common(spark, monkeypatch):
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", 20)
    text = " ".join(f"a{p} b{p} c{p} d{p} e{p} x{p}y{k}" for p in range(30) for k in range(40))
    own = text.encode().split()
    value, at = substrings.anchors(own)
    places = Counter(anchor for anchor, _ in set(zip(value.view(np.int64).tolist(), at.tolist())))
    found = substrings.repeated_anchors(spark.createDataFrame([(1, text.encode())], "doc_id long, text binary")).first().anchors
    assert {x.anchor: x.common for x in found} == {anchor: n > 20 for anchor, n in places.items() if n > 1}
    assert any(x.common for x in found)


def test_passage_of_every_document_is_combined_where_it_fills_a_shard(spark, monkeypatch):
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", 1)
    monkeypatch.setattr(substrings, "INDEX_WORDS", 50)
    passage = " ".join(f"p{k}" for k in range(25))
    rows = [(k, f"a{k} {passage} b{k}") for k in range(60)] + [(70, f"{passage} {passage}"), (71, " ".join(f"q{k}" for k in range(30)))]
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r.doc_id: (r.n_removed, r.kept_text) for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
    assert got == {0: (0, rows[0][1]), 70: (50, ""), 71: (0, rows[-1][1])} | {k: (25, f"a{k} b{k}") for k in range(1, 60)}


def test_windows_too_short_for_an_anchor_are_refused(docs):
    with pytest.raises(ValueError, match="at least 5 words"):
        substrings.remove_repeats(docs, window=4)


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 3, 400)
    at = np.arange(400 - 5)
    low, high = fm_index.FMIndex(text, 6).rows(at)
    grams = Counter(tuple(text[k : k + 6]) for k in at)
    assert (high - low).tolist() == [grams[tuple(text[k : k + 6])] for k in at]


def test_katz_followers_sum_to_one_and_beat_unigrams(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 3_000)
    learned = {k: [*words((text or "").lower()), None] for k, text in texts.items() if k % 5}
    probes = {1000 + k: f"w1 {w}" for k, w in enumerate([*WORDS, "unseen"])}
    vocabulary = {w for own in learned.values() for w in own}
    probes |= {2000 + k: f"w1 {w.decode()}" for k, w in enumerate(sorted(vocabulary - {None} - {w.encode() for w in WORDS}))}
    rows = [(k, text, k % 5 == 0) for k, text in texts.items()] + [(k, t, True) for k, t in probes.items()] + [(3000, "w1", True)]
    got = {r.doc_id: r for r in katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    tokens = [w for own in learned.values() for w in own]
    counts = Counter(tokens)
    for k, text in texts.items():
        own = [*words((text or "").lower()), None]
        base = sum(np.log10((counts[w] + 1) / (len(tokens) + len(counts) + 1)) for w in own)
        assert got[k].base_score == pytest.approx(base) and got[k].n_known == sum(w in counts for w in own)
        assert got[k].train_tokens == len(tokens)
    assert all(np.isfinite(r.score) for r in got.values())
    held = [r for k, r in got.items() if k in texts and r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 1.2


def test_katz_scores_equal_a_plain_model_whose_followers_sum_to_one(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 2_000)
    rows = [(k, text, k % 4 == 0) for k, text in texts.items()] + [(1000, "w1 never w2 W3 w3 never never", True)]
    read = {k: [*words((text or "").lower()), "end"] for k, text, _ in rows}
    learned = [read[k] for k, _, out in rows if not out]
    single, pairs = Counter(w for own in learned for w in own), Counter(pair for own in learned for pair in zip(["start", *own], own))
    kept = lambda counts: katz.katz_discounts(np.array([sum(n == c for n in counts.values()) for c in range(7)], float))
    share = lambda count, discounts: count * (discounts[count] if count < len(discounts) else 1)
    of_words, of_pairs, total = kept(single), kept(pairs), sum(single.values())
    unknown = max(1 - sum(share(n, of_words) for n in single.values()) / total, 1 / (total + 1))
    scale = (1 - unknown) / sum(share(n, of_words) for n in single.values())
    alone = lambda word: share(single[word], of_words) * scale if word in single else unknown
    followers: dict = {}
    for before, word in pairs:
        followers.setdefault(before, []).append(word)
    times = lambda before: len(learned) if before == "start" else single[before]

    def weight(before) -> float:
        seen = followers.get(before, [])
        left = 1 - sum(share(pairs[before, word], of_pairs) for word in seen) / max(times(before), 1)
        return max(left, 1e-12) / (1 - sum(map(alone, seen)))

    weights = {before: weight(before) for before in {"start", *(w for own in read.values() for w in own)}}
    after = lambda before, word: share(pairs[before, word], of_pairs) / times(before) if (before, word) in pairs else weights[before] * alone(word)
    for before in ("start", b"w1", b"w7", b"never"):
        assert sum(after(before, word) for word in [*single, "unknown"]) == pytest.approx(1)
    got = katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    for r in got:
        own = read[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(after(*pair)) for pair in zip(["start", *own], own)), rel=1e-9)
    assert len(got) == len(rows)


def test_katz_discounts_keep_a_share_of_each_low_count():
    for times in ([0, 100, 40, 22, 14, 10, 7], [0, 0, 0, 0, 0, 0, 0], [0, 3, 0, 0, 1, 0, 0]):
        kept = katz.katz_discounts(np.array(times, float))
        assert ((kept[1:] > 0) & (kept[1:] < 1)).all()


def test_labelled_rows_drawn_are_those_of_the_lowest_hash(spark, monkeypatch):
    monkeypatch.setattr(quality, "LABELLED_ROWS", 3_000)
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    drawn = {r.doc_id for r in quality.drawn_rows(ids).collect()}
    assert drawn == {r.doc_id for r in ids.selectExpr("doc_id", "xxhash64(doc_id) h").orderBy("h").limit(3_000).collect()}
    assert quality.drawn_rows(ids.limit(70)).count() == 70 and quality.drawn_rows(ids.limit(0)).count() == 0


def test_quality_rules(spark):
    rng = random.Random(2)
    clean = [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(150)]
    rows = [(k, text if k % 3 else text.replace(" ", "%% ")) for k, text in enumerate(clean)] + [(900, None), (901, "a b"), (902, "a b c " * 60)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 120)] + [(121, None)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all(judged[k].kept == (k % 3 > 0) for k in range(150))
    assert all(judged[k].base_failed and not judged[k].kept for k in (900, 901, 902))
    assert judged[902].n_repeat_words == 180 and judged[900].n_words == 0


def test_toxic_documents_are_rejected(spark):
    # The insults are made up for the test.
    rng = random.Random(8)
    clean = [rng.choices(WORDS, k=rng.randint(60, 200)) for _ in range(240)]
    rows = [(k, " ".join(own if k % 4 else [*own, "Grobnik!", *own[:9], "you", "snarfel,"])) for k, own in enumerate(clean)]
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(160)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in quality.judge_documents(docs, labels).filter("kept").collect()} == {k for k in range(240) if k % 4}


def test_text_statistics_by_hand():
    found = dict(zip(quality.STATISTICS, quality.text_statistics("a b c x\n\na b c é|\n \na b c x".encode())))
    assert found == {"n_words": 12, "word_chars": 13, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 11, "n_lines": 3, "n_capitals": 0}


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_documents(docs, block_words=8).collect()
    assert rows and sorted(r.doc_id for r in rows) == sorted(texts)
    assert sorted(rows) == sorted(mixing.mix_documents(docs, block_words=8).collect())
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert all(r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 12
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    votes = {f"p{k}": rng.randint(1, 1000) for k in range(12)}
    parties = spark.createDataFrame([(0, p, float(v), 77) for p, v in votes.items()], "g int, p string, v double, seats long")
    got = {r.p: r.quota for r in mixing.apportion(parties, ["g"], ["p"], "v", "seats").collect()}
    quotients = sorted(((-v / (2 * s + 1), p) for p, v in votes.items() for s in range(77)))[:77]
    assert got == dict(Counter(p for _, p in quotients)) | {p: 0 for p in votes if p not in {q for _, q in quotients}}


@pytest.mark.parametrize("piece_rows", [1_000_000, 2])
def test_shards_are_even_and_gapless(docs, texts, monkeypatch, piece_rows):
    monkeypatch.setattr(sharding, "PIECE_ROWS", piece_rows)
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len((t or "").encode()) + 16 for k, t in texts.items()}
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and max(slots) < 5


def test_copies_share_a_shard_unless_they_fill_one(spark):
    copies = ["many copies"] * 3_000 + [f"few copies {k}" for k in range(2_000) for _ in range(3)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"), shards=6).collect()
    shards: dict[str, set[int]] = {}
    for r in rows:
        shards.setdefault(copies[r.doc_id], set()).add(r.shard)
    hot = shards.pop("many copies")
    assert len(hot) > 1 and max(hot) - min(hot) == len(hot) - 1 and all(len(own) == 1 for own in shards.values())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_fingerprints_tell_equal_texts_and_find_edits(spark, docs, texts):
    got = {r.doc_id: r.fingerprint for r in merkle.fingerprint_documents(docs).select("doc_id", "fingerprint").collect()}
    assert all((got[a] == got[b]) == ((texts[a] or "") == (texts[b] or "")) for a in texts for b in texts)
    old, new = "One. Two.\nThree.\n\nFour.\nFive.", "One. Two.\nThree.\n\nFour!\nFive."
    row = spark.createDataFrame([(old, new)], "a string, b string").select(
        merkle.edited_paragraphs(merkle.sections(docs_column("a")), merkle.sections(docs_column("b"))).alias("edits"),
        merkle.likeness(merkle.passages(docs_column("a")), merkle.passages(docs_column("b"))).alias("near"),
        merkle.likeness(merkle.passages(docs_column("a")), merkle.passages(docs_column("a"))).alias("same"),
    ).first()
    assert [tuple(e) for e in row.edits] == [(1, 1)] and 0.5 < row.near < 1 and row.same == 1


def docs_column(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_archives_are_a_round_trip(spark, tmp_path):
    long = "".join(random.Random(6).choices("ab \r\né", k=50_000))
    pages = {3: "<p>x</p>", 1: None, 2: "", 5: "<p>x</p>", 7: long, 8: "WARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\n", 9: long}
    rows = [(k, None if k == 3 else f"http://a.example/{k} \n", html, "x") for k, html in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), str(tmp_path / "a"), segment_bytes=2_000)
    got = {int(r.record_id.split(":")[-1][:-1]): r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert set(got) == set(pages)
    for k, html in pages.items():
        payload, first = (html or "").encode(), min(j for j in pages if (pages[j] or "") == (html or ""))
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if first == k else ("revisit", f"<urn:page:{first}>"))
        assert got[k].payload_bytes == len(payload) and got[k].whole
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[k].payload is None if first != k else bytes(got[k].payload) == payload


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("a<p>b<p>c  d<br>e", "a\n\nb\n\nc d\ne"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
    ("<table><tr><th>name<th>n<tr><td>x &amp; y<td>10</table>", "name   n\nx & y  10"),
    ("<head><title>t</title></head><body><script>if (a < b) {}</script>x<div hidden>y</div><p style='display: none'>z</p>", "x"),
    ("<pre>a\n  b</pre><!-- c --><b>d</b>e", "a\n  b\n\nde"),
    ("<div>" * 2000 + "deep" + "<a href='", "deep"),
    ("<table>" * 700 + "deep", "deep"),
    ("<p class='a hidden b' data-x='display:none'>a</p><p STYLE = 'color:red; Display : none'>b</p><dialog>c</dialog>", "a"),
    ("<table><td>a<td>b</table>", "a  b"),
    ("<table><tbody><td>a</td><td>b</td></tbody></table>", "a  b"),
    ("<table><form><tr><td>a</td><td>b</td></tr></form></table>", "a  b"),
    ("<table><tr>x<td>a</td><td>b</td>y</tr>z</table>", "xyz\na  b"),
    ("<table><tr><td>a<td><table><tr><td>b<td>c</table><tr hidden><td>d<td>e</table>", "a  b c"),
    ("<ul><li>a<ul></li><li>b</ul></ul>c", "- a\n  - b\n\nc"),
    ("<pre>\na\n\nb\n</pre>c", "a\n\nb\n\nc"),
    ("<head><title>t</title><p>a</p>", "a"),
    ("<head><title>t</title>a</br>b", "a\nb"),
    ("<p>a <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1</annotation></semantics></math> b</p>", "a x=1 b"),
    ("<svg><title>t</title><desc>d</desc><defs/><defs><text>u</text></defs><path fill='none'/><text>a</text><text>b</text></svg>c", "a\nb\nc"),
    ("<svg><title/><text display='none'>a</text><foreignObject><p>b</p></foreignObject></svg><svg/><desc>c</desc>", "b\n\nc"),
])
def test_visible_text(html, text):
    assert html_text.page_text(html) == text


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    results = [
        simhash.near_duplicates(none), packing.pack_documents(none, packing.tokenizer_file()), substrings.remove_repeats(none),
        katz.score_documents(none.selectExpr("doc_id", "text", "false AS held_out")), quality.judge_documents(none, labels),
        mixing.mix_documents(none), sharding.shard_documents(none), merkle.fingerprint_documents(none), html_text.extract_text(pages),
        warc.read_archives(spark, str(tmp_path / "none")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
