"""Tokens, languages and hosts, on rows made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chainfeed.llm import bpe, characters, host_reputation, language, simple8b, token_counts, token_files

# Made-up texts with what splits or merges unusually: runs of white space, special
# strings, composed and rare letters, and words too long for the short-word merge.
TEXTS = [
    "", None, " ", "  ", "a  b", "a \n b \n", " x", "x ", "\n\n a", "don't'll 's DON'T", "\u3000 a b  c",
    "a<|endoftext|> b<|endoftext|>", "<|startoftext|>", "é" * 300, "ab" * 5000 + " " + "z" * 49,
    "\x1c a\x1fb \x85 c", "123 4\u096b\u096c \u00b2\u2167", "\U0001F600\U0001F600", "\t \t", " \u200b ",
    "ΟΔΟΣ ΣΑΣ", "İstanbul", "e\u0301a \u0301b", "日本語 テキスト", "The quick brown fox. " * 3000,
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)


@pytest.fixture(scope="module")
def library_ids():
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return [e.ids for e in library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_ids_equal_the_librarys_and_decode_to_the_text(docs, library_ids):
    found = bpe.token_round_trip(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert row["ids"] == library_ids[row["doc_id"]]
        assert row["decoded"] == (TEXTS[row["doc_id"]] or "")
    path = vocabulary("byte_bpe_50k.json")
    apart = docs.select("doc_id", bpe.encode_texts("text", path).alias("ids")).select(
        "doc_id", bpe.decode_ids("ids", path).alias("decoded")).collect()
    assert {r["doc_id"]: r["decoded"] for r in apart} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_new_letters_and_digits_split_as_in_the_library():
    """Every character that only one side knows, between letters, marks, digits and white space."""
    known = characters.library_differences()
    odd = [chr(c) for c in range(0x110000) if characters.regex.match(known.marks, chr(c))] + list(known.lower)
    assert len(odd) > 1000
    texts = ["".join(f"a{c}b {c}{c}1{c}.{c}  {c}" for c in odd[i::400]) for i in range(400)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library, definition = Tokenizer.from_file(vocabulary(name)), bpe.read_definition(vocabulary(name))
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        if name.startswith("byte"):
            _, encoder = bpe.merge_encoder(definition, known)
            files = token_files.LibraryEncoder(definition, known)
            assert [x.tolist() for x in encoder.encode(texts)] == [x.tolist() for x in files.encode(texts)] == want
        else:
            counter = token_counts.TokenCounter(definition, token_counts.whole_tokens(definition), known)
            assert counter.count(texts).tolist() == list(map(len, want))


def test_short_and_long_words_merge_alike():
    table = bpe.MergeTable(bpe.read_definition(vocabulary("byte_bpe_50k.json")))
    words = [b"tokenization", b"aaaaaaaaaaaaaaaaaaaaa", "größenordnung".encode(), b"x", b" the"]
    order, counts, ids = table.encode(words)
    for i, part in zip(order, np.split(ids, np.cumsum(counts)[:-1])):
        assert part.tolist() == table._merge_long(words[i]).tolist()


def test_arrays_of_texts_encode_as_the_library_does():
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoder = token_files.LibraryEncoder(bpe.read_definition(path), characters.library_differences())
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    texts = ["", " ", "a", " a", "a ", "a  b", "\na b", "a<|endoftext|> b", "it's, so. it's", "\n\nc d\n\n e\n", *(t or "" for t in TEXTS),
             *(f"one {c}two{c} three" for c in spaces), *(f"one {c}" for c in spaces)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode_array(pa.array(texts))] == want
    assert [x.tolist() for x in encoder.encode_array(pa.array(texts)[3:])] == want[3:]
    assert encoder.encode_array(pa.array([""]))[0].tolist() == []


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    definition = bpe.read_definition(vocabulary("byte_bpe_50k.json"))
    encoder = token_files.LibraryEncoder(definition, characters.library_differences())
    encoder.seen = Counted()
    ids = encoder.encode_array(pa.array(["so it goes" + " and so it goes" * 500] * 3))
    assert len({x.tobytes() for x in ids}) == 1 and len(ids[0]) == 2003
    assert encoder.seen.lookups < 10


def test_token_files_hold_all_ids_in_document_order(spark, docs, library_ids, scratch_dir):
    path = scratch_dir + "/tokens"
    token_files.write_token_files(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2)
    assert {r["doc_id"]: r["ids"] for r in token_files.read_token_ids(spark, path).collect()} == {
        i: [*ids, 2] for i, ids in enumerate(library_ids)}
    start = 0
    for i, row in enumerate(token_files.token_file_index(spark, path).orderBy("doc_id").collect()):
        ids = np.array([*library_ids[i], 2], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_token_files_of_no_documents(spark, docs, scratch_dir):
    path = scratch_dir + "/none"
    token_files.write_token_files(docs.filter("false"), path, vocabulary("byte_bpe_50k.json"))
    assert token_files.token_file_index(spark, path).count() == 0


@pytest.mark.parametrize("top", [2, 300, 50_000, 2**33, 2**62])
def test_simple8b_round_trip(top):
    draw = np.random.default_rng(top % 97)
    for size in (0, 1, 7, 500, simple8b.BLOCK + 3):
        values = draw.integers(0, top, size).astype(np.uint64)
        if size > 5:
            values[[0, 3, -1]] = 2**64 - 1, 2**60, 2**60 - 1
        packed, offsets = simple8b.pack(values)
        assert (simple8b.unpack(packed, offsets) == values).all()
    assert len(simple8b.pack(np.zeros(600, np.uint64))[0]) == 80


def test_counts_equal_the_librarys(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    counted = token_counts.token_counts(docs, vocabulary("word_bpe_49k.json"), limit=100).collect()
    for row in counted:
        text = TEXTS[row["doc_id"]] or ""
        wanted = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), wanted)
        assert row["over_limit"] == (wanted > 100)


def test_tagger_gradients_match_differences():
    draw = np.random.default_rng(4)
    tagger = language.ByteTagger(
        ["a", "b"], draw.normal(size=(2, 9, 256)), draw.normal(size=(2, 9, 3)), draw.normal(size=(2, 7)))
    codes, labels = draw.integers(0, 3, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        # The states are kept in single precision, hence the wide steps below.
        found, _ = tagger.probabilities(codes)
        return -np.log(found[np.tile(labels, 5), np.arange(20)]).mean()

    slopes = tagger.gradients(codes, labels)
    for weight, slope in zip((tagger.enter, tagger.carry, tagger.out), slopes):
        for _ in range(4):
            at = tuple(draw.integers(0, n) for n in (*weight.shape[:-1], min(weight.shape[-1], 3)))
            kept = weight[at]
            weight[at] = kept + 1e-2
            up = loss()
            weight[at] = kept - 1e-2
            down = loss()
            weight[at] = kept
            assert slope[at] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_languages_of_held_out_texts(spark, docs):
    """Two made-up languages with their own syllables."""
    draw = np.random.default_rng(5)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "erg", "und", "ölt"]}
    rows = [(i, " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(40)), lang)
            for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None)],
                                  "doc_id bigint, text string, lang string")
    tagger = language.learn_languages(frame.filter("doc_id % 5 > 0"))
    found = frame.select("doc_id", "lang", language.identify_language("text", tagger).alias("f")).collect()
    assert all(r["f"]["lang_pred"] == r["lang"] for r in found if r["doc_id"] < 200)
    assert {r["f"]["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    blank = language.learn_languages(frame.filter("false"))
    unknown = frame.select(language.identify_language("text", blank).alias("f")).collect()
    assert {tuple(r["f"]) for r in unknown} == {("und", 0.0)}
    odd = docs.select(language.identify_language("text", tagger).alias("f")).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r["f"]["score"] <= 1 for r in odd)


def test_pooled_probabilities_are_means_over_all_bytes():
    draw = np.random.default_rng(8)
    tagger = language.ByteTagger(
        ["a", "b", "c"], *[draw.normal(size=s).astype(np.float32) for s in ((2, 24, 256), (2, 24, 8), (3, 17))])
    texts = ["", "x", "é" * 40, "plain text of more than one stretch " * 9, "y" * 64]
    found = language.pooled(tagger, texts)
    for text, row in zip(texts, found):
        data, total = text.encode(), np.zeros(3)
        for at in range(0, len(data), language.STRETCH):
            part = data[at:at + language.STRETCH]
            codes = np.frombuffer(part.ljust(language.STRETCH, b"\0"), np.uint8)[:, None]
            total += tagger.probabilities(codes)[0][:, :len(part)].sum(axis=1)
        assert row == pytest.approx(total / max(len(data), 1), abs=1e-5)


def test_bad_rates_shrink_from_host_to_domain_to_suffix(spark):
    """Made-up outcomes; the rates follow from the formulas of a beta-binomial prior at each level."""
    counts = {"a.one.org": (30, 25), "b.one.org": (2, 0), "x.two.org": (50, 1), "y.com": (10, 9), "n.com": (0, 0)}
    outcomes = spark.createDataFrame(
        [(h, i < k) for h, (n, k) in counts.items() for i in range(n)] + [("n.com", None)], "host string, bad boolean")
    found = {r["host"]: r for r in host_reputation.host_reputation(outcomes, strength=20.0, z=2.0).collect()}

    def total(end, of):
        return sum(c[of] for h, c in counts.items() if h.endswith(end))

    def shrunk(n, k, prior):
        return (k + 20 * prior) / (n + 20)

    overall = (total("", 1) + 1) / (total("", 0) + 2)
    for host, (n, k) in counts.items():
        domain, suffix = ".".join(host.split(".")[-2:]), "." + host.split(".")[-1]
        prior = shrunk(total(domain, 0), total(domain, 1), shrunk(total(suffix, 0), total(suffix, 1), overall))
        mean = shrunk(n, k, prior)
        low = max(mean - 2 * (mean * (1 - mean) / (n + 21)) ** 0.5, 0)
        assert (found[host]["bad_rate"], found[host]["bad_rate_low"]) == (pytest.approx(mean), pytest.approx(low))


RULES = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow")]


def test_urls_are_judged_by_the_longest_rule_or_their_host(spark):
    """Made-up pages: hosts under farm.org are mostly bad, one with a single outcome included."""
    urls = ["http://Shop.com/en/1?x", "https://www.SHOP.com/en/", "http://a.shop.com/fr", "http://shop.com",
            "http://bad.farm.org/x", "http://new.farm.org/y#z", "http://fine.net?q=/en/", None, "no url", "x://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame(
        [("bad.farm.org", True)] * 200 + [("fine.net", False)] * 400 + [("once.net", True), ("x", None)],
        "host string, bad boolean")
    found = {r["page_id"]: r for r in host_reputation.judge_urls(pages, outcomes, RULES).collect()}
    assert [found[i]["rule"] for i in range(len(urls))] == [
        "shop.com/en/", "www.shop.com/en/", "com/", *[None] * 7]
    assert [found[i]["verdict"] for i in range(7)] == [
        "block", "allow", "allow", "allow", "block", "block", "allow"]
    assert [(found[i]["host"], found[i]["path"]) for i in (0, 5, 6, 7, 8, 9)] == [
        ("shop.com", "/en/1"), ("new.farm.org", "/y"), ("fine.net", ""), ("", ""), ("", ""), ("", "")]
    assert 0.5 < found[5]["bad_rate"] < found[4]["bad_rate"]
    assert host_reputation.judge_urls(pages.filter("false"), outcomes.filter("false"), []).count() == 0


def test_registered_domains_by_public_suffix(spark):
    wanted = {
        "a.spam.com.cn": "spam.com.cn", "x.y.co.in": "y.co.in", "shop.com.mx": "shop.com.mx", "com.cn": "com.cn",
        "a.b.co.uk": "b.co.uk", "a.b.c.ck": "b.c.ck", "a.www.ck": "www.ck", "a.b.example.com": "example.com",
        "a.b.pvt.k12.ma.us": "b.pvt.k12.ma.us", "localhost": "localhost", "": ""}
    frame = spark.createDataFrame([(host,) for host in wanted], "host string")
    host = frame["host"]
    found = frame.select("host", host_reputation.registered_domain(host).alias("domain"),
                         host_reputation.registered_domain(host, ["example.com"]).alias("own")).collect()
    assert {r["host"]: r["domain"] for r in found} == wanted
    assert {r["host"]: r["own"] for r in found}["a.b.example.com"] == "b.example.com"
