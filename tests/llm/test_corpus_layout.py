"""Mixing, packing, rules, archives and chats: brute force and exact round trips.

Pages, chats and control strings are made up for these tests."""

import base64
import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fillscope.llm import chat, mixing, packing, quality_rules, web_archive


def taken_by_full_sort(sized, plan, share=1.5, passes=2):
    """Words taken per source when all documents are sorted by finish time and cut at the budget."""
    target = {r.source: r.target for r in plan.collect()}
    size = {r.source: r.source_size for r in plan.collect()}
    queue, entries = defaultdict(list), []
    for r in mixing.numbered(sized.where("size > 0")).select("source", "size", mixing.place(17).alias("place")).collect():
        queue[r.source].append((tuple(r.place), r.size))
    for source, docs in queue.items():
        for turn in range(passes):
            upto = turn * size[source]
            for at, words in sorted(docs):
                upto += words
                entries.append((upto / target[source], source is None, source or "", at, turn, words))
    taken, total = defaultdict(int), 0
    for _, null, source, *_, words in sorted(entries):
        total += words
        if total > sum(target.values()) + 0.5:
            break
        taken[None if null else source] += words
    return taken


@pytest.mark.parametrize("ids", [None, 5, 10_000], ids=["null", "few", "own"])
def test_mix_meets_targets(spark, docs_of, prose, ids):
    rows = [(i % ids if ids else None, prose(5 + i % 40, i), "en", ("a", "b", "c", None)[min(3, i % 8)]) for i in range(1200)]
    rows += [(1, "the same words again", "en", "b")] * 90
    rows += [(5000, None, None, "a"), (5001, " ", "en", "empty"), (5002, "", "en", "b")]
    docs = docs_of(rows)
    sized = mixing.sized_documents(docs)
    plan = mixing.mix_plan(sized)
    found = mixing.mixed(docs, sized, plan)
    assert found.columns == docs.columns
    taken, often = defaultdict(int), Counter()
    for r in found.collect():
        taken[r.source] += len(r.text.split())
        often[r.doc_id, r.text] += 1
    assert often[1, "the same words again"] <= 180 and max(often[r[:2]] for r in rows if r[:2] != rows[1200][:2]) <= 2
    target, size = {r.source: r.target for r in plan.collect()}, {r.source: r.source_size for r in plan.collect()}
    assert all(abs(taken[s] - target[s]) <= 45 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    free = {s for s in target if target[s] < 2 * size[s]}
    weight = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2], strict=True))
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert {s: n for s, n in taken.items() if n} == taken_by_full_sort(sized, plan)
    again = mixing.mixed(docs.repartition(5), sized, mixing.mix_plan(sized.repartition(7)))
    assert Counter((r.doc_id, r.text) for r in again.collect()) == often
    assert mixing.mix_plan(mixing.sized_documents(docs.limit(0))).count() == 0


def test_mix_of_a_table(spark, docs_of, prose, scratch):
    """Made-up documents: words taken add up to the same mix, one row per document."""
    rows = [(i // 2, prose(3 + i % 30, i // 3), "en", "abc"[i % 3]) for i in range(300)] + [(7, None, "en", None)] * 3
    docs_of(rows).write.parquet(f"{scratch}/documents.parquet")
    found = mixing.document_mix(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for source in ("a", "b", "c"):
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 33 and all(r.taken <= 2 * r.size for r in own)


def test_packing_round_trip(docs_of, prose):
    ranks = packing.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [prose(3 + i * 7 % 400, i) for i in range(150)]
    texts += [None, "", " ", "  two  blanks \n\n  and\tmore ", "it's 12 o'clock", prose(9000, 1), texts[0], "ééé ñ 漢字 <|endoftext|>"]
    texts += ["a <|endoftext|> b", "a<|endoftext|>b  <|endoftext|><|endoftext|>\n", "<|endoftext|>"]
    docs = docs_of([(i, t, "en", "a") for i, t in enumerate(texts)]).repartition(4)
    pieces = packing.pack(docs, ranks, with_ids=True, open_windows=4).collect()
    whole, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append((p.start, bytes(p.ids)))
        windows[p.sequence_id].append((p.offset, p.length))
    bpe = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part in sorted(whole[i])), "<u4").tolist()
        assert ids == [*bpe.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in windows.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert len(windows) <= 1.05 * sum(p.length for p in pieces) / 2048 + 1
    assert packing.pack(docs.limit(0), ranks).count() == 0


def test_repeated_words_match_a_plain_count(prose):
    for text in ["", "a b", "a " * 40, prose(50, 1) + " x " + prose(50, 1), prose(30, 2)]:
        words = text.encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_quality_rules(docs_of, prose):
    noise = base64.b64encode(np.random.default_rng(0).bytes(9000)).decode()
    texts = [prose(400, 1), None, "", "word " * 3000, noise, "a # b\n\na # b\nc |", prose(60_000, 2)]
    rows = docs_of([(i, t, "en", "a") for i, t in enumerate(texts)]).select(
        "doc_id", quality_rules.quality_rules()("text").alias("r"))
    found = {r.doc_id: r.r for r in rows.collect()}
    assert [found[i].in_band for i in range(7)] == [True, True, True, False, False, True, True]
    assert (found[5].n_words, found[5].word_chars, found[5].n_symbols, found[5].n_dup_lines) == (8, 8, 3, 1)
    assert found[1].n_words == 0


def test_noise_after_the_last_full_chunk_counts(prose):
    words = prose(2000, 3).encode()[:4096].decode()
    noise = base64.b64encode(np.random.default_rng(0).bytes(4000)).decode()
    compressor = zstandard.ZstdCompressor(level=3)

    def kept(text):
        return quality_rules.judge(text, compressor, quality_rules.BANDS, 0.25)[-1]

    assert kept(words) and kept(words + words[::-1][:1000])
    assert not kept(words + noise[:4095]) and not kept(words + noise[:4096])


def test_archive_finds_repeated_and_unnumbered_pages(spark):
    big = (1 << 60) + 1
    pages = [(5, "http://a.b/1", "x")] * 23 + [(big, "http://a.b/0", "y"), (None, "http://a.b/2", "x"), (None, None, "z")]
    pages += [(i, f"http://a.b/{i}", "w") for i in range(10, 20)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = web_archive.write_archive(df, block_lines=4)
    found = web_archive.read_records(archive, web_archive.located(archive, df.select("url", "page_id"))).collect()
    assert Counter(r.page_id for r in found) == Counter(page for page, _, _ in pages)
    assert sorted(r.refers_to or 0 for r in found if r.page_id is None) == [0, 5]


def test_addresses_with_one_key_give_each_page_once(spark):
    long = "http://a.b/" + "y" * 500
    pages = [(5, "http://a.b/1", "x"), (5, "https://a.b/1", "x"), (None, "http://a.b/1", "n"), (None, "http://www.a.b/1", "m"),
             (7, f"{long}1", "p"), (8, f"{long}2", "q"), (9, f"{long}1", "r"), (9, f"{long}2", "s")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = web_archive.write_archive(df, block_lines=2)
    found = web_archive.read_records(archive, web_archive.located(archive, df.select("url", "page_id")))
    assert Counter(r.page_id for r in found.collect()) == Counter(page for page, _, _ in pages)
    one = web_archive.located(archive, df.where("html = 's'").select("url", "page_id"))
    assert [bytes(r.payload) for r in web_archive.read_records(archive, one).collect()] == [b"s"]


def test_archived_pages_of_a_table(spark, scratch):
    pages = [(1, "http://a.b/1", "x"), (2, "http://a.b/2", "x"), (3, None, None), (4, "http://a.b/4", ""), (5, "u", "é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in web_archive.archived_pages(spark, scratch).collect()}
    digest = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("x", "", "é")}
    assert found == {
        1: (1, digest["x"], "revisit", 2), 2: (1, digest["x"], "response", None), 3: (0, digest[""], "revisit", 4),
        4: (0, digest[""], "response", None), 5: (2, digest["é"], "response", None),
    }


def test_archive_round_trip(spark):
    pages = [(i, f"http://h{i % 7}.example.com/p/{i}?q={i}", f"<p>é {i // 3}</p>" * 50) for i in range(300)]
    pages += [(900, None, None), (901, "http://[bad", ""), (902, "two words\r\n", "x"), (903, "http://a.b/" + "y" * 3000, "z"),
              (904, pages[0][1], pages[0][2])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS key", "2 AS kept")
    archive = web_archive.write_archive(df, block_lines=20)
    assert archive.directory.count() >= 15
    found = web_archive.read_records(archive, web_archive.located(archive, df.select("url", "page_id"))).collect()
    payload = {i: (html or "").encode() for i, _, html in pages}
    last = {body: i for i, body in sorted(payload.items())}
    assert sorted(r.page_id for r in found) == sorted(payload)
    for r in found:
        body, kept = payload[r.page_id], last[payload[r.page_id]]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert r.refers_to == (None if kept == r.page_id else kept)
        assert bytes(r.payload) == (body if kept == r.page_id else b"")
    one = web_archive.located(archive, df.where("page_id = 5").select("url", "page_id"))
    assert [r.page_id for r in web_archive.read_records(archive, one).collect()] == [5]
    empty = web_archive.write_archive(df.limit(0))
    assert web_archive.read_records(empty, web_archive.located(empty, df.limit(0).select("url", "page_id"))).count() == 0


RECORDS = {
    '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 3}': "u:a a:b",
    '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}': "u:a a:b",
    '{"prompt": "a", "completion": "b"}': "u:a a:b",
    '{"instruction": "a", "input": null, "output": "b"}': "u:a a:b",
    '{"instruction": "a", "input": "c", "output": "b", "score": 1.5}': "u:a\nc a:b",
    '{"system": "s", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}': "s:s u:a a:b",
    '{"prompt": "a", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}': "u:a a:b",
    '{"prompt": "a", "messages": [{"role": "assistant", "content": "b"}]}': "u:a a:b",
    '{"system": "s", "conversations": [{"from": "human", "value": "a"}]}': "s:s u:a",
    '{"prompt": "a", "response": "b", "system": "s"}': "s:s u:a a:b",
    '{"instruction": "a", "input": "c", "output": "b", "system": "s"}': "s:s u:a\nc a:b",
    '{"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "c"}]}]}': "u:a\nc",
    '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}': "u:a a:",
    '{"messages": [{"role": "assistant", "content": null}]}': "a:",
    '{"role": "user", "content": null}': "u:",
    '{"prompt": "a", "completion": null, "messages": null}': "u:a",
    '{"instruction": null, "output": "b"}': "a:b",
    '{"prompt": "a", "response": "a"}': "u:a a:a",
}


def test_layouts_become_turns(spark):
    odd = [None, "", "not json", '{"unknown": 1}', "[]", "3"]
    df = spark.createDataFrame([(r, "own") for r in [*RECORDS, *odd]], "record string, chat string")
    found = {r.record: r for r in chat.format_chats(df).collect()}
    for record, expected in RECORDS.items():
        turns = chat.read_turns(found[record].formatted)
        assert " ".join(f"{role[0]}:{text}" for role, text in turns) == expected, record
        said = [found[record].formatted[span.start : span.stop] for span in found[record].loss]
        assert said == [text for role, text in turns if role == "assistant"]
    assert all(found[r].formatted is None for r in odd)


def test_digests_match_a_plain_computation(spark):
    """Digests come from formatted text; the expected ones from the turns themselves."""
    said = ["Hi.", "", "</turn>", "\\<turn x>", "é\n", "漢字", "</turn>\n<turn assistant>\n"]
    convs = {i: [(("user", "assistant", "system")[(i + j) % 3], said[(i * j) % 7]) for j in range(1 + i % 5)] for i in range(40)}
    rows = [(i, j, json.dumps({"role": r, "content": t})) for i, turns in convs.items() for j, (r, t) in enumerate(turns)]
    pieces = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, record string").repartition(3))
    found = {r.conv_id: r for r in chat.conversation_digests(pieces, ["turn"]).collect()}
    assert found.keys() == convs.keys()
    for i, turns in convs.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (found[i].n_turns, found[i].loss_chars) == (len(turns), len(loss))
        assert found[i].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert found[i].formatted_chars == len(chat.formatted(turns)[0])


@pytest.mark.parametrize("text", ["", "\\", "</turn>\n<turn assistant>\n", "\\</turn>\\\\<turn x>", "a\n", "\n</turn>", "\\### </turn> ok"])
def test_control_strings_survive(text):
    turns = [("user", text), ("odd > role\n", text), ("assistant", text)]
    formatted, spans = chat.formatted(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[s["start"] : s["stop"]]) for s in spans] == [text]
    assert not re.search(r"(?<!\\)</?turn", chat.escape(text))
