"""Corpus operators on small rows made up for the tests, against brute force or round trips."""

from __future__ import annotations

import hashlib
import itertools
import random
import string
import time
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

from gridflux.llm import (components, exact_dedup, language, main_text, packing,
                          repeated_spans, secret_scan, simhash, token_counts, toxicity)
from gridflux.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, size int, kept boolean"


def word(r: random.Random) -> str:
    return "".join(r.choice(["ka", "lo", "mi", "ten", "ru", "sha", "vo"]) for _ in range(r.randint(1, 4)))


def prose(r: random.Random, n: int) -> str:
    return " ".join(word(r) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empties, copies, near copies, a long text, odd characters; columns named like results."""
    r = random.Random(4)
    base = prose(r, 300)
    rows = [None, "", " \t\n", base, base.replace(" ", "\n"), base + " end", None, "a", "Å é 😀 ▁ <s> x",
            "so  many   spaces ", prose(r, 9000), "ab " * 400, base[:700] + prose(r, 60) + base[900:], "!?"]
    return [(k, t, "en", 1, False) for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_sql_and_extend_the_index(spark, odd, odd_rows, nothing):
    index = exact_dedup.new_index(spark)
    found = exact_dedup.dedupe_batch(odd, index).toPandas()
    con = duckdb.connect()
    documents = odd.toPandas()
    sql = Path(exact_dedup.__file__).with_name("exact_duplicates.sql").read_text()
    want = con.sql(sql).df()
    both = found.merge(want, on=list(want.columns))
    assert len(both) == len(found) == len(want) == len(odd_rows)
    later = spark.createDataFrame([(99, odd_rows[3][1] + " "), (100, "new")], "doc_id long, text string")
    again = {r.doc_id: r for r in exact_dedup.dedupe_batch(later, index).collect()}
    assert not again[99].kept and again[99].keep_id in (3, 4) and again[100].kept
    assert exact_dedup.dedupe_batch(nothing, index).count() == 0


def test_token_counts_equal_the_encoder(odd, odd_rows, nothing):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in token_counts.count_tokens(odd, path, limit=100).collect()}
    for doc_id, text, *_ in odd_rows:
        n = len(model.encode(text or ""))
        assert (got[doc_id].n_tokens, got[doc_id].over_limit) == (n, n > 100)
        assert got[doc_id].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_packing_places_every_id_once_within_all_limits(odd, odd_rows, nothing):
    from tokenizers import Tokenizer

    path, limits = tokenizer_file("word_bpe_49k.json"), packing.Limits(256, 5, 200)
    whole = Tokenizer.from_file(path)
    got = packing.pack_texts(odd, path, 2, limits, prompt="lang", with_ids=True).toPandas()
    for doc_id, text, lang, *_ in odd_rows:
        prompt = whole.encode(lang, add_special_tokens=False).ids
        ids = prompt + whole.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = got[got.doc_id == doc_id].sort_values("start")
        assert [i for p in pieces.ids for i in p] == ids
        assert pieces.loss_tokens.sum() == len(ids) - len(prompt)
        for p in pieces.itertuples():
            part = np.array(ids[p.start:p.start + p.length], "<u4")
            assert p.ids_crc32 == zlib.crc32(part.tobytes()) and p.doc_tokens == len(ids)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        total = s.length.sum()
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and total & (total - 1) == 0
        assert total <= 256 and len(s) <= 5 and s.loss_tokens.sum() <= 200
    assert packing.pack_texts(nothing, path, 2).count() == 0


@pytest.mark.parametrize("crowded", [2, 32])
def test_simhash_links_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    r = random.Random(8)
    values = [0, 1, 3, 7]
    for _ in range(40):
        v = r.getrandbits(64)
        values += [v, *(v ^ sum(1 << r.randrange(64) for _ in range(r.randint(1, 3))) for _ in range(6))]
    values = sorted(set(v & (1 << 64) - 1 for v in values))
    fps = spark.createDataFrame([(k, simhash.signed(v)) for k, v in enumerate(values)], "id long, fp long")
    roots = dict(components.connected_components(simhash.similar_fingerprints(fps, 2)).collect())
    want = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= 2:
                    want[i] = want[j] = min(want[i], want[j])
        if all(want[w] == w for w in want):
            break
    assert [roots.get(k, k) for k in range(len(values))] == want


def test_near_duplicates_of_odd_rows(odd, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert len(got) == 14
    assert all(got[k].component_id == 0 and got[k].fingerprint == "0" * 16 for k in (0, 1, 2, 6))
    assert got[4].component_id == got[3].component_id == 3
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("crowded", [1, 5000])
def test_repeated_spans_equal_brute_force(spark, odd, odd_rows, nothing, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(odd, with_text=True).collect()}
    seen = set()
    for doc_id, text, *_ in odd_rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        r = got[doc_id]
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == (left, len(data), sum(gone), spans)
        assert r.kept_sha256 == hashlib.sha256(left).hexdigest()
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_suffix_array_is_sorted():
    data = np.frombuffer(b"banana\0bandanaaaa\0nab\0" * 3, np.uint8)
    order, text = repeated_spans.suffix_array(data, 100), data.tobytes()
    assert [text[k:] for k in order] == sorted(text[k:] for k in range(len(text)))


def test_language_is_learned_and_letterless_texts_are_undetermined(odd, nothing, spark):
    r = random.Random(2)
    other = lambda: " ".join(r.choice(["der", "und", "schön", "weiß", "nicht"]) + word(r)[:2] for _ in range(80))
    model = language.build_filter([("xx", prose(r, 80)) for _ in range(30)] + [("yy", other()) for _ in range(30)])
    tests = [(k, other() if k % 2 else prose(r, 80)) for k in range(40)]
    got = dict((r.doc_id, r.lang_pred) for r in language.identify_languages(
        spark.createDataFrame(tests, "doc_id long, text string"), model).collect())
    assert all(got[k] == ("yy" if k % 2 else "xx") for k in got) and len(got) == 40
    assert {r.lang_pred for r in language.identify_languages(odd, model).where(
        "doc_id IN (0, 1, 2, 13)").collect()} == {language.UNKNOWN}
    assert language.identify_languages(nothing, None).count() == 0


def test_rare_languages_are_sampled_whole(spark):
    rows = [(k, f"text {k}", "xx") for k in range(50)] + [(99, "late " * 2000 + "end", "yy"), (100, None, "yy"), (101, "t", None)]
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 10)
    assert [x for x, _ in sample] == ["xx"] * 10 + ["yy"] and sample[-1][1].endswith("end")


def test_languages_are_counted_like_exact_sets():
    r = random.Random(3)
    samples = [(x, prose(random.Random(f"{x}{k}"), 60).translate(str.maketrans("aeiou", vowels)))
               for x, vowels in (("xx", "aeiou"), ("yy", "oaeiu"), ("zz", "uoaei")) for k in range(9)]
    model = language.build_filter(samples, least=0)
    sets = {x: {g for g in np.unique(np.concatenate([language.ngrams(t) for y, t in samples if y == x])).tolist()
                if sum(g in language.ngrams(t) for y, t in samples if y == x) > 1} for x in ("xx", "yy", "zz")}
    for _, text in r.sample(samples, 9):
        grams = language.ngrams(text).tolist()
        share = {x: sum(g in known for g in grams) / len(grams) for x, known in sets.items()}
        lang, score = model.predict(text)
        assert share[lang] == max(share.values()) and score == pytest.approx(share[lang], abs=0.01)


def test_toxicity_generalises_to_held_out_texts(odd, nothing, spark):
    r = random.Random(5)

    def text(bad: int) -> str:
        words = prose(r, r.randint(5, 200)).split()
        for _ in range(3 * bad):  # insults made up for the test
            words.insert(r.randrange(len(words)), r.choice(["zorgface", "blugbrain", "zorghead"]))
        return " ".join(words)

    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    net = toxicity.train_network(rows[:400])
    scores = toxicity.Scorer(net).score([t for t, _ in rows[400:]])
    assert np.mean((scores >= 0.5) == [y for _, y in rows[400:]]) > 0.95
    assert toxicity.score_toxicity(odd, net).where("score BETWEEN 0 AND 1").count() == 14
    assert toxicity.drop_toxic(odd, None).schema == odd.schema
    assert toxicity.train_network([("a", 0)]) is None and toxicity.score_toxicity(nothing, net).count() == 0


def test_labelled_texts_are_learned_to_their_end(spark):
    docs = spark.createDataFrame([(1, "so " * 9000 + "end", 5), (2, None, 5), (3, "b", 5)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (3, None)], "doc_id long, toxic int")
    got = dict((y, t) for t, y in toxicity.labelled_sample(docs, labels))
    assert got[0] == "b" and got[1].endswith(" end") and len(got) == 2


def test_page_keeps_its_article_and_drops_furniture():
    weights = main_text.train_weights(["<body><nav><a href=x>Home</a></nav><article><h1>T</h1><p>Some words, here. "
                                       "More.</p></article><footer>(c)</footer></body>"] * 20)
    html = ("<body><nav><li>Menu</nav><script>var a = '<p>no</p>'</script><article><h1>Big &amp; small</h1>"
            "<p>One\n  two<br>three <b>four</b><p>Last</article><div class='comments'><p>I liked this, a lot. "
            "Really, thanks for it.</div><div class=ad>Buy</div><footer>(c)</footer>")
    assert main_text.main_text(html, weights) == "Big & small\nOne two three four\nLast"
    assert [main_text.main_text(h, weights) for h in ("", "<", "<nav>x</nav>", "<script>")] == [""] * 4


def test_pages_of_unended_and_unclosed_tags_take_linear_time():
    for piece in ("<a ", "<b></i>", "<div></span>", "<!", "<div><li></li>"):
        started = time.monotonic()
        main_text.parse(piece * 30_000)
        assert time.monotonic() - started < 10
    assert main_text.parse("<p>one</p> 1 <2 and <b")[1][-1][1] == "1 <2 and <b"


def test_marginals_equal_a_sum_over_all_labellings():
    nodes, _ = main_text.parse("<div><nav>a</nav><p>b, c. d.</p><ul><li>e</ul></div>")
    weights = main_text.PRIOR
    total, _ = main_text.beliefs(nodes, weights)
    own = [sum(weights[f] for f in n.features) for n in nodes]
    mass = np.zeros((len(nodes), 2))
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(o * y for o, y in zip(own, labels)) + weights["agree"] * sum(
            labels[k] == labels[n.parent] for k, n in enumerate(nodes) if k)
        mass[range(len(nodes)), labels] += np.exp(score)
    assert total == pytest.approx(list(np.log(mass[:, 1] / mass[:, 0])))


def test_odd_pages_get_a_row_each(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (2, None, "<article><p>x &lt; y</article>", 6)],
                                  "page_id long, url string, html string, n_chars int")
    got = main_text.extract_text(pages, main_text.PRIOR).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [("", 0), ("x < y", 5)]


def test_secret_patterns_and_tagged_spans(odd, nothing):
    # Credentials made up for the test.
    text = "Token: short1 api_key = 'abcdEFGH1234' AKIAABCDEFGHIJKL deadbeef" + "0123abcd" * 4
    spans = secret_scan.pattern_spans(text)
    assert [(secret_scan.KINDS[k], text[s:e]) for s, k, e in spans] == [
        ("assign", "api_key = 'abcdEFGH1234"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "deadbeef" + "0123abcd" * 4)]
    r = random.Random(1)
    key = lambda: "".join(r.choice("abcdef0123456789") for _ in range(18))
    sample = [f"{prose(r, 20)} password={key()} {prose(r, 20)} mail.{word(r)}7@example.com" for _ in range(80)]
    tagger = secret_scan.Tagger(secret_scan.train_field(sample))
    new = f"{prose(r, 10)} passphrase={(k := key())} {prose(r, 10)} mail.x7@example.com"
    assert [new[s:e] for s, _, e in tagger.spans(new, [])][0].endswith(k)
    assert secret_scan.scan_secrets(odd, None).where("spans = ''").count() == 14
    assert secret_scan.scan_secrets(nothing, None).count() == 0


def test_field_finds_secrets_that_no_pattern_fits():
    # All keys and host names are made up for the test.
    r = random.Random(9)
    made = lambda letters, n: "".join(r.choices(letters, k=n))
    hexes = "0123456789abcdef"
    plain = lambda: f"{prose(r, 30)} call 555-{made('0123456789', 4)} or {word(r)}{r.randrange(99)}@mail{r.randrange(9)}.example.com {prose(r, 9)}."
    sample = [f'{prose(r, 20)} token = "{made(hexes, 40)}" {prose(r, 20)}' for _ in range(100)] + [plain() for _ in range(100)]
    tagger = secret_scan.Tagger(secret_scan.train_field(sample))
    forms = ["Authorization: Bearer {}", "pwd={}", "https://admin:{}@db.example.com/x", "-u root -p {}"]
    found = 0
    for k in range(200):
        key = made(string.ascii_letters + string.digits, 24)
        text = f"{prose(r, 12)} {forms[k % 4].format(key)} {prose(r, 12)}"
        assert not secret_scan.pattern_spans(text)
        found += any(key in text[start:end] for start, _, end in tagger.spans(text, []))
    assert found >= 180
    assert sum(len(tagger.spans(plain(), [])) for _ in range(200)) <= 2


def test_code_far_into_a_text_marks_its_file():
    assert secret_scan.file_class("words " * 5000 + "\nimport os\n") == 1
    assert secret_scan.file_class("words " * 5000) == 0


def paths_of(length: int):
    return itertools.product(range(3), repeat=length)


def test_the_decoded_path_is_the_best_of_all():
    r = np.random.default_rng(4)
    field = secret_scan.train_field(['a token = "0123456789abcdef0123456789abcdef" b'] * 3)
    for _ in range(30):
        scores = r.normal(size=(5, 3)) * 3
        total = lambda path: sum(scores[k, y] for k, y in enumerate(path)) + sum(
            field.steps[a, b] for a, b in zip((0, *path), (*path, 0)))
        assert total(field.decode(scores)) == pytest.approx(max(map(total, paths_of(5))))


def test_runs_that_share_an_anchor_and_half_a_digest_stay(spark):
    # Made up: the digests of the two texts around the same anchor agree in their upper 32 bits.
    rows = [(k, f"{n:068d}mwagmtaefjluuhzlwqviyvrfachdjxsr{'-' * 60}") for k, n in enumerate((102087, 151758))]
    data = np.frombuffer("".join(t for _, t in rows).encode(), np.uint8)
    runs = repeated_spans.Runs(data, np.repeat([160, 320], 160), 100)
    assert runs.anchor[0] == runs.anchor[1] and len(set((runs.digest >> np.uint64(32)).tolist())) == 1
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.n_removed for r in found.collect()] == [0, 0]
