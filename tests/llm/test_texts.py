"""Corpus operators on small made-up texts, against plain statements of what they compute."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import exact_dedup, page_text, quality_cnn, revisits, toxicity_cnn
from sluice.llm.decontaminate import Scanner, drop_contaminated, find_overlaps, hit_words
from sluice.llm.near_dedup import Matching, drop_near_duplicates, group_near_duplicates
from sluice.llm.packing import Capacities, Tokenizer, best_fit, cut, pack, pieces
from sluice.llm.personal_data import find_personal_data
from sluice.llm.repeats import _counted_parts, maximal_repeats, remove_repeats

DOCS = "doc_id bigint, text string, kept string"  # ``kept`` clashes with a column operators add


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(1)
    return lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]


def test_exact_duplicates(spark):
    docs = frame(spark, ["a", None, "b", "a", "", "A", "a"]).union(frame(spark, ["a"]))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(docs).collect()}
    assert got == {0: (6, 4, False), 1: (4, 2, False), 2: (2, 1, True), 3: (6, 4, False), 4: (4, 2, True),
                   5: (5, 1, True), 6: (6, 4, True)}
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()) == [2, 4, 5, 6]
    assert exact_dedup.drop_duplicates(docs.union(docs)).count() == 4
    assert exact_dedup.mark_duplicates(docs, filter_bits=64).count() == 8  # an overfull filter changes nothing
    assert exact_dedup.mark_duplicates(docs.limit(0)).count() == 0


def test_benchmark_windows(spark, words):
    item, short = words(20), ["only", "three", "words"]
    texts = [" ".join(words(30)), " ".join(words(5) + item[3:17] + words(5)), "É! ONLY, three\nWords.", None, "", "..."]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None)], "item_id bigint, text string")
    found = find_overlaps(frame(spark, texts), bench)
    got = {r.doc_id: r for r in found.withColumn("hit", hit_words()).collect()}
    assert [got[i].hit for i in range(6)] == [0, 14, 3, 0, 0, 0]
    assert [got[i].overlap.item_ids for i in range(3)] == [[], [7], [8]]
    span = got[2].overlap.spans[0]
    assert texts[2][span.start:span.end] == "ONLY, three\nWords"
    blocks = {r.doc_id: r.hit for r in find_overlaps(frame(spark, texts), bench, block_texts=1).withColumn("hit", hit_words()).collect()}
    assert blocks == {i: r.hit for i, r in got.items()}
    assert sorted(r.doc_id for r in drop_contaminated(frame(spark, texts), bench).collect()) == [0, 3, 4, 5]
    assert Scanner([], 13).scan("a b")["n_words"] == 2


def test_near_duplicates_match_brute_force(spark, words):
    origin = words(120)
    texts = [" ".join(words(60)) for _ in range(20)]
    for i in range(30):  # copies of one origin, which link through it and not always with each other
        copy = list(origin)
        copy[i * 3:i * 3 + i % 12] = words(i % 12)
        texts.append(" ".join(copy).upper() if i % 2 else "  ".join(copy))
    texts += [" ".join(origin), None, "", "word", "Word", "a b", "b a"]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return set(zip(w, w[1:])) if len(w) > 1 else set(w)

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    rows = group_near_duplicates(frame(spark, texts), Matching(words=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    left = drop_near_duplicates(frame(spark, texts), Matching(words=2))
    assert left.columns == ["doc_id", "text", "kept"]
    assert {r.doc_id for r in left.collect()} == {i for i, c in enumerate(component) if i == c}
    assert group_near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_links_inside_a_family_of_similar_texts(spark):
    form = [f"form{i}" for i in range(300)]  # a filled-in form: any two texts are 71 percent alike
    texts = [form + [f"own{i}x{k}" for k in range(60)] for i in range(60)]
    for i in range(0, 20, 2):  # but these pairs 85 percent
        texts[i + 1][300:330] = texts[i][300:330]
    docs = frame(spark, [" ".join(t) for t in texts])
    rows = group_near_duplicates(docs, Matching(words=1, bands=2, rows=1)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 if i < 20 else i for i in range(60)}


def test_repeated_strings_match_brute_force(spark, words):
    shared = " ".join(words(60)).encode()
    texts = [b"x" + shared[:250] + b"yy", shared[30:290], "é".encode() * 180, b"no repeat", b"", shared[:199]]
    texts += [shared[5:300] + b"q" + shared[100:301], ("the the " * 60).encode()]
    windows = [t[i:i + 200] for t in texts for i in range(len(t) - 199)]
    got = {r.doc_id: r for r in remove_repeats(frame(spark, [t.decode() for t in texts] + [None])).collect()}
    for i, t in enumerate(texts):
        hit = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if windows.count(t[k:k + 200]) > 1:
                hit[k:k + 200] = True
        assert bytes(got[i].kept) == np.frombuffer(t, np.uint8)[~hit].tobytes()
    assert got[len(texts)].n_bytes == 0


def test_large_groups_of_repeats_are_counted(spark, words):
    shared = " ".join(words(60))[:300]
    docs = frame(spark, [" ".join(words(40)) + shared[i % 7:] + " ".join(words(40)) for i in range(30)] + ["the " * 150])
    whole = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert all(r.removed for r in whole.values())
    assert {r.doc_id: r for r in remove_repeats(docs, group_contexts=0).collect()} == whole


def test_counted_windows_are_never_broadcast(spark, scratch):
    columns = "anchor bigint, left int, key bigint, n bigint, context binary"
    spark.createDataFrame([(1, 0, i, 1, bytearray(b"a" * 300 + b"%d" % i)) for i in range(3)], columns).write.parquet(f"{scratch}/c")
    parts = _counted_parts(spark.read.parquet(f"{scratch}/c"), 200)
    assert {(r.key, *r.parts[0]) for r in parts.collect()} == {(i, 0, 300) for i in range(3)}
    assert "BroadcastHashJoin" not in parts._jdf.queryExecution().executedPlan().toString()


def test_maximal_repeats_list_all_occurrences():
    strings = [b"--abcde++", b"==abcdf__", b"abc"]
    found = {(n, tuple(sorted(zip(s.tolist(), o.tolist())))) for n, s, o in maximal_repeats(strings, np.zeros(3, int), 3)}
    assert found == {(4, ((0, 2), (1, 2))), (3, ((0, 2), (1, 2), (2, 0)))}


def test_personal_data(spark):
    # Made-up contact details; the card number is a well-known test number.
    texts = ["mail a.b@mail.example.com, from 10.0.0.255 or 10.0.0.256", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "é😀 call +1 (555) 010-9999", None, "1" * 50_000, "a." * 30_000 + "@b"]
    texts += [f"reach admin user{i}@corp.example now" for i in range(9)] + ["reach admin root@intranet now", "see root@intranet"]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, texts)).collect()}
    assert got[0].base == "email:5:25,ip:32:42" and got[1].base == "card:4:23" and got[2].base == "phone:8:25"
    assert [got[i].base for i in (3, 4, 5)] == [""] * 3
    assert got[15].spans == "email:12:25" and got[15].base == "" and got[16].spans == ""


def test_page_text(spark):
    page = ("<body><div id=top><p>Welcome</p></div><nav>Menu</nav><article><h1>T{0}</h1><p>A &amp; <i>b</i>c\n {0}"
            "<p>Same.<div class='comments'>Nice!</div></article><script>x='</p>'</script><div>All rights</div>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    rows += [(7, "http://b.example/", page.format(7)), (8, None, None), (9, "x", "")]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[3] == "T3 A & bc 3 Same." and got[8] == got[9] == ""
    assert got[7] == "Welcome T7 A & bc 7 Same. All rights"  # one page is no template


def page_texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_classes_never_remove_the_article(spark):
    pages = ["<div class='layout has-sidebar'><article>A</article></div>", "<div id=content-no-comments><p>B</div>",
             "<main>C<section id=share-prices>D</section></main>",
             "<div class='page sidebar'><article>E</article><div class=related><article>no</article></div></div>",
             "<article>F</article><div id=comments><article class=comment>no</article></div><p class='x ad'>no"]
    assert page_texts(spark, pages) == ["A", "B", "C D", "E", "F"]


def test_boxes_that_recur_inside_main_are_deleted(spark):
    page = ("<main><p>Read our notice</p><h1>T{0}</h1><article><p>By <b>us</b> {0}<div><p>Subscribe</div><p>Licence"
            "</article></main>")
    assert page_texts(spark, map(page.format, range(6))) == [f"T{i} By us {i} Licence" for i in range(6)]


def test_templates_lie_on_a_share_of_the_pages(spark):
    pages = [f"<div>Menu</div><p>Text {i}</p>" + "<p>A quotation</p>" * (i < 6) for i in range(200)]
    assert page_texts(spark, pages) == [f"Text {i}" + " A quotation" * (i < 6) for i in range(200)]


def test_packing(spark):
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 100, 3000)
    for rule in ("norm", "dot"):
        for room in (Capacities(100, 100, 10_000), Capacities(100, 3, 5000)):
            fits = lengths[lengths**2 <= room.attention]
            sequence, offset = best_fit(fits, room, rule)
            assert np.bincount(sequence, fits).max() <= room.tokens
            assert np.bincount(sequence).max() <= room.documents
            assert np.bincount(sequence, fits**2).max() <= room.attention
    assert best_fit(lengths, Capacities(100, 100, 10_000))[0].max() + 1 <= 1.03 * lengths.sum() / 100
    assert cut(5, 2) == [(0, 1), (1, 2), (3, 2)] and cut(2, 2) == [(0, 2)] and cut(4, 2) == [(0, 2), (2, 2)]


def test_tokens_equal_the_public_tokenizer(spark):
    import os

    from tokenizers import Tokenizer as Public

    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    public, own = Public.from_file(os.path.join(folder, "byte_bpe_50k.json")), Tokenizer(ranks)
    texts = ["Hello there's\n\n  two", "", " é😀\t x ", "a" * 500, "<|endoftext|> 12,5", "a <|endoftext|> b", "a \n <|endoftext|><|endoftext|>  b"]
    for t in texts:
        assert np.frombuffer(own.ids(t), "<u4").tolist() == public.encode(t, add_special_tokens=False).ids
    packed = pack(pieces(frame(spark, [*texts, None]), ranks, size=16), Capacities(16, 16, 256)).toPandas()
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered["offset"] == ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]).all()
    assert ordered.groupby("sequence_id")["length"].sum().max() <= 16


def test_revisits(spark):
    # A made-up crawl of one page under several spellings of its address.
    rows = [(1, "http://www.a.example/x/", 10, 200, {"etag": "1", "content-type": "t", "date": "d1"}),
            (2, "https://a.example/x?utm_source=b#c", 20, 304, {"etag": "W/1", "date": "d2", "content-type": "no"}),
            (3, "http://a.example/x", 30, 304, {"etag": "2"}), (4, "http://a.example/x", 5, 304, {}), (5, None, 9, 304, {}),
            (6, "http://a.example/x?q=1", 40, 304, {})]
    captures = spark.createDataFrame(rows, "capture_id bigint, url string, ts bigint, status int, headers map<string,string>") \
        .selectExpr("capture_id", "url", "timestamp_seconds(ts) as ts", "status", "headers")
    got = {r.capture_id: (r.outcome, r.response_id, r.headers) for r in revisits.resolve_revisits(captures).collect()}
    assert got[2] == ("resolved", 1, {"etag": "W/1", "content-type": "t", "date": "d2"})
    assert {i: got[i][0] for i in (3, 4, 5, 6)} == {3: "changed", 4: "no_response", 5: "no_response", 6: "no_response"}


@pytest.mark.parametrize("model, marks", [(quality_cnn, "%%% ### $$$"), (toxicity_cnn, "vile")])
def test_networks_learn_marks_and_score_odd_texts(model, marks, words):
    texts = [" ".join(words(40) + ([marks] * 8 if i % 3 == 0 else []) + words(40)) for i in range(600)]
    labels = [int(i % 3 == 0) for i in range(600)]
    network = model.fit_network(texts[:450], labels[:450])
    scores = network.scores(pa.array(texts[450:]))
    assert ((scores > 0.5) == np.array(labels[450:], bool)).mean() > 0.95
    odd = network.scores(pa.array([None, "", "é" * 300_000, texts[0], texts[0]], pa.string()))
    assert np.isfinite(odd).all() and odd[3] == pytest.approx(odd[4], abs=1e-4) and odd[0] == pytest.approx(odd[1])


def test_digest_helper_is_plain_sha256(spark):
    row = exact_dedup.mark_duplicates(frame(spark, ["é"])).first()
    assert row.text_sha256 == hashlib.sha256("é".encode()).hexdigest()
