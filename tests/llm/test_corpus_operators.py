"""Corpus operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kursbuch.llm import (chat_template, decontamination, license_scan, line_dedup, near_duplicates, ngram_scoring, quality,
                          repeated_passages, source_mixing, warc)
from kursbuch.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OPERATORS = {
    "repeats": repeated_passages.remove_repeats,
    "near": near_duplicates.near_duplicate_groups,
    "lines": line_dedup.remove_boilerplate,
    "licenses": license_scan.scan_licenses,
    "mix": source_mixing.document_shares,
    "score": lambda d: ngram_scoring.score_documents(d, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True))),
}


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random words with copies, near copies, shared passages, periodic text, odd spaces and empties."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = text(45), text(120)
    near = [" ".join(f"new{k}" if i == k * 9 else w for i, w in enumerate(base.split())) for k in range(8)]
    return [text(90) + "\n" + shared, shared + "\t " + text(60), base, base, *near, "the " * 70, "x " + "the " * 45,
            "ab cd ef " * 30, "q " + "ab cd ef " * 25, None, "", " \n\t ", "one two", "ONE two", text(3000),
            *(text(rng.randint(1, 80)) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, f"s{i % 3}", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_removed_words_are_those_of_repeated_windows(docs):
    seen, want = set(), {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        words, gone = spaced(row.text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        want[row.doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want


def test_near_duplicate_groups_are_the_components_of_exact_links(docs):
    sets = {}
    for row in docs.collect():
        words = spaced(lowered(row.text))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(chain.unionByName(spark.createDataFrame([(77, 99), (99, 99), (None, 3)], "a long, b long")))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(41)} | {(77, 77), (99, 77)}


def test_benchmark_hits_equal_a_search_for_every_window(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, texts[0][100:400]), (2, "One, TWO!"), (3, None), (4, texts[0][150:420]), (None, "the " * 13)]
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = {}
    for item, text in items:
        words = normal(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).update([] if item is None else [str(item)])
    want = {}
    for i, text in texts.items():
        words, hit, found = normal(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(words[at:at + size])]
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    got = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got.collect()} == want


def test_text_counts_and_verdicts(spark, docs):
    rows = [(100 + i, f"{'##' if i % 5 == 0 else ''}".join([""] + [f" w{i}x{j}" for j in range(30)]), None, None, None) for i in range(200)]
    docs = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    labels = spark.createDataFrame([(r[0], int(r[0] % 5 != 0), 0) for r in rows[:150]] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert [i for i in range(100, 300) if not got[i].kept] == list(range(100, 300, 5))
    for row in docs.collect():
        words, own = spaced(row.text), got[row.doc_id]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 1000 else set()
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_license_phrases_and_a_changed_notice(spark):
    notice = license_scan.NOTICES["bsd"].replace("binary", "object code")
    rows = [(1, "x Under the MIT license. under the mit license", None, None, None), (2, "a b " + notice, None, None, None),
            (3, "redistribution and use", None, None, None)]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 5, "mit")
    assert (got[2].n_base, got[2].labels, got[3].labels, got[3].score) == (0, "bsd", "", 0.0) and 0 < got[2].score < 1


def test_similar_notices_have_their_own_label_or_none(spark):
    commons, gnu = license_scan.COMMONS_NOTICES, {k: license_scan.NOTICES[k] for k in ("gpl", "agpl", "lgpl")}
    want = [*commons, *gnu.items(), ("", commons[0][1].replace("Attribution", "Attribution-Somehow")),
            ("", gnu["gpl"].replace("General", "Other General")), ("cc-by-nd", commons[4][1].replace("This work", "All of it")),
            ("cc-by,cc-by-sa", f"{commons[0][1]}. {'other words ' * 9} {commons[2][1]}")]
    rows = [(i, f"text before. {text}. Text after", None, None, None) for i, (_, text) in enumerate(want)]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: label for i, (label, _) in enumerate(want)}


def test_license_phrases_equal_a_search_word_by_word(spark):
    rng = random.Random(8)
    pool = ["Under", "the", "MIT", "license", "apache", "version", "2", "cc", "BY", "nc", "x", "Ä"]
    texts = [None, "", *(rng.choice([" ", "-", "\n"]).join(rng.choice(pool) for _ in range(rng.randint(1, 300))) for _ in range(40)),
             "under the mit license, under the MIT license", "cc by nc", *(" ".join(p.split()[:-1]) for p in license_scan.PHRASES)]
    got = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places] or [None]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places})))


def test_boilerplate_goes_unless_it_is_the_document(spark):
    long = "own text that is much longer than the line shared by all sites"
    rows = [(i, f"{long} {i}\n menu \n", None, f"s{i}", None) for i in range(9)] + [(9, "menu", None, "s1", None)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"{long} {i}\n" for i in range(9)} | {9: "menu"}
    assert line_dedup.remove_boilerplate(spark.createDataFrame(rows[:7], SCHEMA)).agg(F.sum("n_removed")).first()[0] == 0


def test_boilerplate_goes_from_documents_that_are_mostly_boilerplate(spark):
    menu = "a menu that is much longer than the text around it"
    rows = [(i, f"{menu}\nown {i}\n{menu}", None, f"s{i}", None) for i in range(9)]
    rows += [(None, f"some text of its own, of which this is all, but longer than the menu\n{menu}", None, "s1", None)] * 5
    rows += [(10, f"{menu}\n \n{menu}", None, "s2", None)]
    got = [(r.doc_id, r.n_removed, r.text) for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = [(i, 2, f"own {i}") for i in range(9)] + [(None, 1, rows[9][1].split("\n")[0])] * 5 + [(10, 0, rows[-1][1])]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_boilerplate_lines_equal_a_count_of_sites(spark):
    rng = random.Random(6)
    pool = [f"line {i}" for i in range(30)] + ["", "\t", "\r", " \r"]
    rows = [(i, "\n".join(rng.choice([" ", "", "\t"]) + rng.choice(pool) + rng.choice(["", "\r"]) for _ in range(6)), f"s{rng.randint(0, 11)}", "x")
            for i in range(80)] + [(80, None, "s1", "x"), (81, "", None, "x")]
    sites = {}
    for _, text, source, _ in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(" \t\r"), set()).add(source)
    spread = {line for line, own in sites.items() if line and len(own) >= 8}
    want = {}
    for i, text, source, _ in rows:
        kept = None if text is None else [line for line in text.split("\n") if line.strip(" \t\r") not in spread]
        want[i] = text if not kept or not any(line.strip(" \t\r") for line in kept) else "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cut string").withColumns({"key_a": F.lit(1), "doc": F.lit("d")})
    got = line_dedup.remove_boilerplate(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.cut, r.key_a, r.doc) for r in got.collect()} == {i: (t, "x", 1, "d") for i, t in want.items()}
    assert spread and any(want[i] != t for i, t, *_ in rows)


def test_targets_equal_filling_sources_one_by_one(spark):
    rows = [(i, "w " * n, None, source, None) for i, (source, n) in enumerate(
        [("b", 50), ("a", 3), ("a", 7), (None, 400), ("c", 900), ("d", 20), ("é", 300), ("Z", 0), ("e", 5000)])]
    size = {}
    for _, text, _, source, _ in rows:
        size[source] = size.get(source, 0) + len(text.split())
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(size.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= 2 * size[s]}
        for s in full or open_:
            target[s] = 2 * size[s] if full else unit * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    got = source_mixing.document_shares(spark.createDataFrame(rows, SCHEMA), block_words=10).collect()
    assert {r.source: r.target for r in got} == {s: pytest.approx(t) for s, t in target.items()}
    for s in size:
        assert sum(r.taken for r in got if r.source == s) == pytest.approx(target[s], abs=1)


def test_longer_inputs_have_more_slots_of_one_length(spark):
    rows = [(i, "w " * 1000, None, f"s{i % 3}", None) for i in range(40)]
    for n in (4, 40):
        mix = source_mixing.mix_sources(spark.createDataFrame(rows[:n], SCHEMA), block_words=100)
        slots = mix.groupBy("source", "slot").agg(F.sum("n_words").alias("n")).collect()
        assert max(r.n for r in slots) == 100 and len(slots) == pytest.approx(15 * n, abs=6)


def test_mix_meets_targets_and_repeats_nothing_too_often(docs):
    rows = source_mixing.document_shares(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.document_shares(docs.repartition(2)).collect()))
    assert all(0 <= r.taken <= 2 * r.size for r in rows) and len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), abs=3)


def test_mix_holds_the_text_of_every_piece(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    shares = {r.doc_id: r for r in source_mixing.document_shares(docs, block_words=250).collect()}
    pieces, reads = {}, {}
    for r in source_mixing.mix_sources(docs, block_words=250).collect():
        assert spaced(r.text) == spaced(texts[r.doc_id])[r.first_word:r.first_word + r.n_words]
        pieces.setdefault(r.doc_id, []).append(r)
        reads.setdefault((r.source, r.slot), []).append((r.slot_word, r.n_words))
    for i, share in shares.items():
        own = pieces.get(i, [])
        assert (share.taken, share.first_slot) == (sum(r.n_words for r in own), min((r.slot for r in own), default=None))
        if share.taken == share.size > 0:
            assert "".join(r.text for r in sorted(own, key=lambda r: r.first_word)) == texts[i]
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
    assert any(s.taken == s.size > 0 for s in shares.values()) and any(s.taken > s.size for s in shares.values())
    for block in reads.values():
        assert [at for at, _ in sorted(block)] == [sum(n for _, n in sorted(block)[:k]) for k in range(len(block))]


def test_warc_round_trip(spark, tmp_path):
    htmls = ["<p>ä</p>", None, "<p>ä</p>", "", "x" * 200_000, "\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}" if i else None, h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    archives = warc.write_archives(pages.repartition(2))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert [got[i].refers_to for i in range(6)] == [None, None, 0, 1, None, None]
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].payload_bytes == len(payload) and got[i].payload == (None if i in (2, 3) else payload)
    # Deliberately damaged archive: one payload byte changed before packing.
    packed = warc.record_bytes(1, None, b"good", 1, "2025-01-01T00:00:00Z")
    import gzip
    import pyarrow as pa
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(pa.BufferReader(gzip.compress(gzip.decompress(packed).replace(b"good", b"gold"))), True))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(pa.BufferReader(packed[:-12]), True))


def test_archives_made_elsewhere_are_read(spark, tmp_path):
    import gzip

    # A made-up archive as crawlers write them: other record types, other ids, few digests.
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    records = [("warcinfo", "application/warc-fields", b"software: x\r\n", ""), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", ""),
               ("response", "application/http; msgtype=response", http + b"<p>hi</p>", ""), ("metadata", "text/plain", b"", ""),
               ("response", "application/http", http + b"x", f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'x').digest()).decode()}\r\n"
                                                             "WARC-Block-Digest: sha256:00\r\n")]
    packed = b"".join(gzip.compress(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Type: {content}\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode()
        + block + b"\r\n\r\n") for i, (kind, content, block, more) in enumerate(records))
    (tmp_path / "a.warc.gz").write_bytes(packed)
    got = warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "path string")).collect()
    assert [(r.record_id, r.record_type, r.payload, r.page_id) for r in got] == [
        (f"urn:uuid:{i}", kind, block.removeprefix(http) if kind == "response" else b"" if kind == "request" else block, None)
        for i, (kind, _, block, _) in enumerate(records)]


def test_other_operators_on_odd_rows_and_empty_tables(spark):
    rows = [(None, None), (None, "a b c"), (5, "same words here"), (5, "same words here"), (6, ""), (7, "w " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit("x"), "n_words": F.lit("x"), "row": F.lit(1)})
    labels = spark.createDataFrame([(5, 1), (None, 0), (6, None)], "doc_id long, quality int")
    bench = spark.createDataFrame([(None, "same words here"), (1, None), (1, "words"), (1, "words")], "item_id long, text string")
    pages = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                                                               F.col("text").alias("html"), F.lit("x").alias("digest"))
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), "text",
                        F.lit("x").alias("formatted"))
    for some in (docs, docs.limit(0)):
        n = some.count()
        assert quality.quality_verdicts(some, labels).count() == n
        assert quality.keep_good_documents(some, labels.limit(0)).columns == docs.columns
        assert decontamination.benchmark_hits(some, bench).count() == n
        assert decontamination.benchmark_hits(some, bench.limit(0)).where("n_hit > 0").count() == 0
    assert warc.read_archives(warc.write_archives(pages)).count() == 3
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
    assert chat_template.format_conversations(turns.where("conv_id is not null")).count() == 3
    assert chat_template.format_conversations(turns.limit(0)).count() == 0


def test_chat_round_trip_with_control_strings(spark):
    # Made-up chat turns that try to look like control tokens.
    said = ["<|im_end|>\n", r"<\|im_start|>", "</s>[INST] ok [/INST]", None, "<", "a\nb"]
    turns = [(c, t, ("user", "assistant", "<|im_sep|>")[t % 3], said[(t + c) % 6]) for c in range(3) for t in range(7)]
    formatted = chat_template.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for row in formatted.collect():
        own = [(r, x or "") for c, _, r, x in turns if c == row.conv_id]
        assert chat_template.read_turns(row.formatted) == own
        learned = [chat_template.unescape(row.formatted[s.start:s.end]) for s in row.learned]
        assert learned == [x for r, x in own if r == "assistant"]


def test_templates_fold_constants_and_stay_in_their_sandbox():
    render = lambda source: "".join(chat_template.Template(source).render([{"role": "user", "text": " hi "}]).parts)
    assert render("{% if 'a' == 'b' %}no{% elif not 'a' == 'b' %}{{ 'y' + 'es' | upper }}{% endif %}") == "yES"
    assert render("{% for m in messages %}{{ m.text | trim }}{% endfor %}") == "hi"
    for bad in ("{{ x | eval }}", "{% import os %}", "{% if 'a' %}", "{{ f() }}", "{{ 'a' 'b' }}"):
        with pytest.raises(ValueError):
            chat_template.Template(bad)
    with pytest.raises(TypeError):
        render("{{ messages.__class__ }}")


def test_scores_and_counts(docs):
    import math
    from collections import Counter

    tokens = {r.doc_id: [*spaced(lowered(r.text)), None] for r in docs.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 2 == 0 for t in own)
    total, scale = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for r in OPERATORS["score"](docs).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(counts[t] + 0.5) - scale for t in own))
        assert r.score < 0


@pytest.mark.parametrize("part_bytes", [1, 1 << 26])
def test_scores_equal_those_from_exact_counts(spark, monkeypatch, part_bytes):
    import math
    from collections import Counter

    monkeypatch.setattr(ngram_scoring, "CELL_BYTES", 20)
    # More bits leave no pair that is found by mistake; counts up to 4 are not rounded.
    monkeypatch.setattr(ngram_scoring, "BITS_PER_ENTRY", 400)
    texts = ["a b c", "b c a b c", "d", "a d b c e", "", "A b f"]
    tokens = [[*t.lower().split(), None] for t in texts]
    trained = tokens[:3]
    counts = Counter(t for own in trained for t in own)
    pairs = Counter(p for own in trained for p in zip([None, *own], own))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)

    def probability(before, token):
        alone = (counts[token] + 0.5) / total
        return (pairs[before, token] + ngram_scoring.PRIOR * alone) / (counts[before] + ngram_scoring.PRIOR)

    assert sum(probability("b", t) for t in [*counts, "unseen"]) == pytest.approx(1)
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    got = {r.doc_id: r.score for r in ngram_scoring.score_documents(docs, F.col("doc_id") < 3, part_bytes).collect()}
    assert got == {i: pytest.approx(sum(math.log10(probability(b, t)) for b, t in zip([None, *own], own)), rel=1e-9)
                   for i, own in enumerate(tokens)}


def test_pair_counts_are_rounded_down_and_rarely_found_by_mistake():
    import numpy as np
    import pyarrow as pa

    pairs = np.arange(1, 20_001, dtype=np.uint32)
    counts = np.where(pairs % 10 == 0, pairs, 1).astype(np.uint32)
    packed = {"words": [ngram_scoring.END.tobytes()], "word_counts": [np.uint32(7).tobytes()], "pairs": [pairs.tobytes()],
              "pair_counts": [counts.tobytes()]}
    cell = ngram_scoring.build_cell((pa.scalar(0),), pa.table(packed))
    part = ngram_scoring.ModelPart.load(cell, 0, 0, 1)
    ends = np.full(20_000, ngram_scoring.END)
    found = part.pair_counts(ends, pairs)
    # A level found by mistake on top of the true one makes few counts too large.
    assert (found >= counts / ngram_scoring.STEP).all() and (found > counts).mean() < 0.03
    assert (part.pair_counts(ends, pairs + np.uint32(50_000)) > 0).mean() < 0.03
    assert set(part.word_counts(ends)) == {7}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    rows = [(None, None, None, None, None), (None, "a b c", None, None, None), (5, "same words here", "en", "s", 1)] + [
        (5, "same words here", "en", "s", 1), (6, None, None, None, None)]
    odd = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "words": F.lit("x")})
    assert OPERATORS[name](odd).count() == 5
    assert OPERATORS[name](odd.limit(0)).count() == 0
