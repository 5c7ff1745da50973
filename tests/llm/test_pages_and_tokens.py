"""Article text, web archives and byte-pair encoding."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from collections import Counter
from datetime import datetime

import numpy as np
from tokenizers import Tokenizer

from shiftcast.llm.articles import main_text, nearest_labels
from shiftcast.llm.bpe import WordEncoder, encoding_round_trip
from shiftcast.llm.web_archive import (
    archive_captures,
    merge_index,
    merge_runs,
    parse_record,
    read_archives,
    sort_key,
    unpack_records,
    url_key,
    write_archives,
)

PROSE = "It was the best of times and it was the worst of times for all the people who lived in the old town by the sea. "


def test_only_the_article_is_left():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p>One&nbsp;two<br>three <b>four</b>
    <p>Five<script>var x="<p>no</p>"</script><form>Mail <input></form><ul><li><a href=/x>Related story</a></ul>
    <section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; us</footer>"""
    assert main_text(page) == "A & B\n\nOne two three four\n\nFive"


def test_without_an_article_element_blocks_are_judged():
    page = f"<div><a href=/a>Home</a> <a href=/b>News</a></div><h2>Title</h2><p>{PROSE * 3}</p><p>Short.</p><p>{PROSE * 2}</p><p><a href=/c>Next page</a></p>"
    assert main_text(page).split("\n\n") == ["Title", (PROSE * 3).strip(), "Short.", (PROSE * 2).strip()]


def test_pages_in_other_languages_are_judged_too():
    texts = [
        "Вечером они вышли из дома и пошли по старой улице к реке, где было тихо и не было людей. Он сказал, что это хорошо. " * 2,
        "昨天晚上我和他在城里的老街上走了很久，那里的人不多，天气也不冷。他说这是一年中最好的时候，我们都很高兴。" * 2,
        "Illalla he lähtivät kotoa ja kävelivät vanhaa katua joelle, jossa oli hiljaista eikä ketään muuta näkynyt missään. " * 2,
    ]
    for text in texts:
        page = f"<div><a href=/a>Aaa</a> <a href=/b>Bbb</a></div><h1>Title</h1><p>{text}</p><p>{text}</p><div><a href=/c>{text[:40]}</a></div>"
        assert main_text(page) == f"Title\n\n{text.strip()}\n\n{text.strip()}"


def test_names_do_not_drop_article_text():
    assert main_text('<main class="has-sidebar"><p>One</p><div class="sidebar">Links</div></main>') == "One"
    page = f'<div class="post comments-open"><h2 id="related-work">Work</h2><p>{PROSE * 2}</p><section id="social-impact"><p>{PROSE}</p></section></div>'
    assert main_text(page).split("\n\n") == ["Work", (PROSE * 2).strip(), PROSE.strip()]
    assert main_text('<div class="widget"><article class="share"><h1 class="banner">A</h1><p>B</p></article></div>') == "A\n\nB"
    comments = '<div id="comments"><article>First!</article></div>'
    assert main_text(f"<article>A</article>{comments}") == main_text(f"<main>A{comments}</main>") == "A"


def test_undecided_blocks_take_the_nearest_label():
    assert nearest_labels([False, None, None, None, True, None]) == [False, False, True, True, True, True]
    assert nearest_labels([None, None]) == [False, False] and nearest_labels([]) == []


def test_broken_pages_do_not_fail():
    assert main_text(None) == main_text("") == main_text("<") == main_text("<script>a") == ""
    assert main_text("<article><p>cut &am") == "cut &am"


def test_runs_are_merged_in_order():
    draw = random.Random(8)
    for k in range(1, 12):
        runs = [sorted((draw.randrange(20), r, i) for i in range(draw.randrange(6))) for r in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


CAPTURES = "page_id long, url string, captured_at timestamp, html string, record_id string, kept string"


def test_archives_return_what_was_written(spark, scratch):
    page = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [
        (1, page), (2, page), (3, "short"), (4, "short"), (5, None), (6, page + "x"), (-5, "minus"), (None, "none"), (None, page),
        (7, "a" * 2000), (7, "a" * 2000), (8, "b" * 2000), (8, "c" * 2000), (2**60 + 1, "large id"),
    ]
    rows = [(i, None if i == 4 else f"http://www.Example.com/p{(i or 0) % 2}", None if i == 3 else datetime(2024, 1, 1 + k), h, "x", "x") for k, (i, h) in enumerate(pages)]
    write_archives(spark.createDataFrame(rows, CAPTURES), f"{scratch}/w", records_per_archive=2)
    index = merge_index(read_archives(spark.read.format("binaryFile").load(f"{scratch}/w")).checkpoint()).collect()
    assert Counter((r.page_id, r.payload_digest, r.captured_at) for r in index) == Counter(
        (i, hashlib.sha1((h or "").encode()).hexdigest(), time) for i, _, time, h, *_ in rows
    )
    keys = [sort_key((r.url_key, r.captured_at, r.page_id, r.record_id)) for r in index]
    assert keys == sorted(keys) and len({r.record_id for r in index}) == len(rows)
    revisits = [(r.page_id, r.refers_to) for r in index if r.record_type == "revisit"]
    assert sorted(revisits, key=str) == [(1, 2), (7, 7), (None, 2)]
    for r in index:
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            fields, _, payload = parse_record(next(unpack_records(archive.read()))[1])
        assert fields["WARC-Record-ID"] == r.record_id
        assert r.record_type == "revisit" and not payload or hashlib.sha1(payload).hexdigest() == r.payload_digest


def test_archives_are_plain_gzip_files_even_with_very_large_records(spark, scratch):
    large = "0123456789abcdef" * (1 << 20) + "end"
    rows = [(1, None, None, large, "x", "x"), (2, None, None, "small", "x", "x")]
    write_archives(spark.createDataFrame(rows, CAPTURES).coalesce(1), f"{scratch}/w")
    files = [f"{scratch}/w/{f}" for f in os.listdir(f"{scratch}/w") if f.startswith("part")]
    payloads = set()
    for file in files:
        with open(file, "rb") as archive:
            content = archive.read()
        records = [record for _, record in unpack_records(content)]
        assert gzip.decompress(content) == b"".join(records)
        payloads |= {parse_record(record)[2].decode() for record in records}
    assert payloads == {large, "small"}


def test_no_captures_give_an_empty_index(spark):
    none = spark.createDataFrame([], "page_id long, url string, captured_at timestamp, html string")
    assert archive_captures(none).count() == 0


def test_url_keys_sort_by_site():
    assert url_key("https://www.example.com/A?b") == "com,example,www)/a?b"
    assert url_key("http://[bad") == "http://[bad"


def test_encoding_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library, draw = WordEncoder(path), Tokenizer.from_file(path), random.Random(9)
    texts = ["", "ΑΣ ΣΑΣ", "<|endoftext|> a<|startoftext|>b", "I'M don't", "日本語 🎉🎉", "a" * 99, "é Å ½ ²", "İ\x1c\x85x"]
    texts += ["".join(draw.choice("abcdethinorsAEé.!0123$   ") for _ in range(200)) for _ in range(300)]
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts += ["".join(draw.choices(characters[: draw.choice([0x3000, 0x20000, None])], k=50)) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        numbers = np.frombuffer(ids, "<u4").tolist()
        assert numbers == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == library.decode(numbers, skip_special_tokens=False)


def test_very_long_words_are_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library, draw = WordEncoder(path), Tokenizer.from_file(path), random.Random(4)
    texts = ["".join(draw.choices(letters, k=n)) for letters in ("ab", "etaoin", "abcdefghijklmnopqrstuvwxyz") for n in (199, 201, 300_000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows_are_encoded(spark, documents, odd_rows):
    rows = {r.doc_id: r for r in encoding_round_trip(spark, documents(odd_rows)).collect()}
    assert len(rows) == len(odd_rows)
    assert rows[1].n_tokens == rows[2].n_tokens == 0
    assert rows[1].ids_sha256 == rows[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
