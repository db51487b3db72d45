"""Token ids, middles and source distances against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from botwatch.llm import fill_in_middle, source_divergence, word_encoding
from botwatch.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, container

SCHEMA = "doc_id long, text string, lang string, source string, ids string"
ODD = [None, "", " \n\t ", "one", "It's ONE, isn't it?", "é€😀 é ñ x\x1cy " * 3, "x" * 70_000, "a b\n" * 40_000, "see <|endoftext|> <|ENDOFTEXT|>a<|startoftext|>",
       "already <P>marked", " leading and trailing  ", "漢字かな交じり文", "<S", "ends with <", "a\0b \0 c"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; a column has the name that operators use for their own."""
    rng = random.Random(4)
    texts = [*ODD, *(" ".join(rng.choice(["Ka", "lo,", "mi", "ru-te", "so", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(90))) for _ in range(150))]
    rows = [(i, t, None if i % 11 == 0 else f"l{i % 2}", None if i % 7 == 0 else f"s{i % 4}", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, "text without an id", None, None, None)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], word_encoding.VOCABULARY)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same(got: list, expected: list) -> bool:
    return sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


@pytest.mark.parametrize("most", [0, 3, 10_000])
def test_ids_and_text_equal_those_of_the_tokenizer(docs, vocabulary, most):
    plain, tokenizer = Tokenizer.from_file(vocabulary), word_encoding.read_tokenizer(vocabulary)
    out = word_encoding.decode_ids(word_encoding.encode_texts(docs, tokenizer, out_col="tokens", table_words=most), tokenizer, "tokens")
    assert out.columns == [*docs.columns, "tokens", "decoded"]
    expected = [plain.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()]
    assert same(out.select("text", "tokens", "decoded").collect(), [
        (r.text, ids, plain.decode(ids, skip_special_tokens=False)) for r, ids in zip(docs.collect(), expected, strict=True)])


def test_the_word_table_holds_the_most_frequent_words(spark):
    texts = spark.createDataFrame([("a a a a b b b c c d",), (None,), (" a b ",)], "text string")
    assert {r.word: r.n for r in word_encoding.frequent_words(texts, most=2).collect()} == {"a": 5, "b": 4}
    assert {r.word for r in word_encoding.frequent_words(texts).collect()} == {"a", "b", "c"}


def test_tokenizers_that_cross_words_are_refused(vocabulary, tmp_path):
    saved = json.loads(Tokenizer.from_file(vocabulary).to_str())
    saved["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    (tmp_path / "t.json").write_text(json.dumps(saved))
    with pytest.raises(ValueError, match="within words"):
        word_encoding.read_tokenizer(str(tmp_path / "t.json"))


def test_ids_outside_the_vocabulary_decode_to_null(spark, vocabulary):
    rows = spark.createDataFrame([(1, [320]), (2, [320, 10**6]), (3, [-1]), (4, []), (5, None)], "id int, ids array<int>")
    got = word_encoding.decode_ids(rows, word_encoding.read_tokenizer(vocabulary)).collect()
    assert {r.id: r.decoded for r in got} == {1: "a</w>", 2: None, 3: None, 4: "", 5: ""}


def test_document_tokens(spark, docs, folder, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    expected = []
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(plain.decode(ids, skip_special_tokens=False))))
    assert same(word_encoding.document_tokens(spark, folder).collect(), expected)


def rearranged(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    ends = [0, *(m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text))]
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = (ends[i] for i in sorted((draws[0] % len(ends), draws[1] % len(ends))))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(ends) - 1, "plain", None, None, sha(text), sha(text)
    if draws[3] % 100 < 80:
        return doc_id, len(ends) - 1, "spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"), sha(text)
    return doc_id, len(ends) - 1, "psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"), sha(text)


def test_document_middles(spark, docs, folder):
    expected = [rearranged(r.doc_id, r.text) for r in docs.collect()]
    assert {e[2] for e in expected} == {"plain", "spm", "psm"}
    assert same(fill_in_middle.document_middles(spark, folder).collect(), expected)


def test_middles_of_characters_are_restored(docs):
    out = fill_in_middle.fill_in_middle(docs, by_word=False, rearranged=100, out_col="ids")
    assert out.columns == docs.columns
    for r in out.select("text", "ids.*", fill_in_middle.original_text(out.ids.output, out.ids.form).alias("again")).collect():
        assert r.again == (r.text or "") and r.n == len(r.text or "")
        assert (r.form == "plain") == (not r.text or "<P>" in r.text)


@pytest.mark.parametrize("offsets", [[], [5], range(7, 300_000), range(0, 300_000, 3), range(1, 300_000, 900), [0, 65_535, 65_536, 200_000]])
def test_boundary_set_selects_every_offset(offsets):
    offsets = np.array(offsets, dtype=np.int64)
    found = BoundarySet(offsets)
    assert len(found) == len(offsets)
    places = range(len(offsets)) if len(offsets) < 1_000 else [0, 1, 63, 64, 65, 21_845, 65_528, 65_529, len(offsets) - 1]
    assert [found.select(i) for i in places if i < len(offsets)] == [offsets[i] for i in places if i < len(offsets)]
    with pytest.raises(IndexError):
        found.select(len(offsets))


def test_containers_take_the_smallest_form():
    assert isinstance(container(np.arange(50_000)), RunContainer)
    assert isinstance(container(np.arange(0, 50_000, 2)), BitmapContainer)
    assert isinstance(container(np.arange(0, 50_000, 100)), ArrayContainer)


def distances(rows: list, least: int) -> list[tuple]:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    times, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for r in rows:
        found = Counter(t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or ""))
        times[r.lang or "", r.source or ""].update(found)
        documents[r.lang or ""].update(found.keys())

    def difference(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, holders in documents.items():
        kept = [t for t, n in holders.items() if n >= least]
        sources = {s: c for (other, s), c in times.items() if other == lang}

        def shares(c: Counter, kept=kept) -> dict[str, int]:
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            others = sorted((-sum(difference(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s)
            typical = sorted((-difference(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t])
            for part, found in (("pair", others), ("term", typical[:10])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


def test_source_distances(spark, docs, folder):
    expected = distances(docs.collect(), 10)
    assert {e[2] for e in expected} == {"pair", "term"}
    assert same(source_divergence.document_sources(spark, folder).collect(), expected)
    assert same(source_divergence.source_divergence(docs, min_documents=10_000).collect(), distances(docs.collect(), 10_000))


def test_shares_are_exact_beyond_64_bits(spark):
    times = 123_456_789_012_345
    row = spark.createDataFrame([(times, 3 * times, 1_000)], "t long, n long, v long")
    assert row.select(source_divergence.share(row.t, row.n, row.v)).first()[0] == 1 + 10**9 * (times + 2) // (3 * times + 2_000)


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    tokenizer = word_encoding.read_tokenizer(vocabulary)
    for out in (word_encoding.decode_ids(word_encoding.encode_texts(none, tokenizer), tokenizer), fill_in_middle.fill_in_middle(none), source_divergence.source_divergence(none)):
        assert out.count() == 0
