"""The text-corpus operators against brute force on small rows, odd ones included.

All texts, addresses, numbers and codes below are made up for these tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditscope.llm import (
    boosting,
    code_search,
    components,
    decontamination,
    language,
    likelihood,
    near_duplicates,
    packing,
    personal_data,
    quality,
    signature_copies,
    token_counts,
    urls,
)
from creditscope.llm.bpe import ByteBpe

VOWELS = ["ba", "ke", "lo", "mi", "nu", "so", "ti", "ra"]
DOCS = "doc_id long, text string, n int, score string, spans int"


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice(VOWELS) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def table(spark, texts):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(3)
    plain = [" ".join(words(draw, n)) for n in (1, 2, 3, 40, 40, 500)]
    return [None, "", " \n\t ", "!", "é 日本 ١٢ 😀's", "<|endoftext|>a <|endoftext|>", "x" * 30_000, *plain, plain[3], plain[3]]


def reference_ids(texts):
    library = Tokenizer.from_file(token_counts.vocabulary_path())
    return [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_those_of_the_library():
    draw = random.Random(1)
    signs = list("ab1 2's\n t!?rvlem\tdé日") + ["<|endoftext|>", "'ll", "  "]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    bpe = ByteBpe(token_counts.vocabulary_path())
    want = reference_ids(texts)
    assert [x.tolist() for x in bpe.encode(texts)] == want
    assert bpe.count(texts).tolist() == [len(x) for x in want]


def test_long_words_are_told_apart_by_their_bytes():
    signs = ["ab"[i.bit_count() % 2] for i in range(1024)]
    texts = ["".join(signs), "".join(signs).translate(str.maketrans("ab", "ba")), "a" * 5000, "a" * 5000]
    bpe = ByteBpe(token_counts.vocabulary_path())
    assert [x.tolist() for x in bpe.encode(texts)] == reference_ids(texts)


def test_token_counts_of_odd_texts(spark, odd_texts):
    got = token_counts.count_tokens(table(spark, odd_texts), token_counts.vocabulary_path(), limit=100).orderBy("doc_id").collect()
    want = reference_ids(odd_texts)
    assert [tuple(r) for r in got] == [(i, len((t or "").encode()), len(x), len(x) > 100) for i, (t, x) in enumerate(zip(odd_texts, want))]
    assert token_counts.count_tokens(table(spark, []), token_counts.vocabulary_path()).count() == 0


def test_packing_returns_every_id_once_without_gaps(spark, odd_texts):
    packed = packing.pack(table(spark, odd_texts), token_counts.vocabulary_path(), capacity=64).collect()
    ids: dict[int, dict[int, bytes]] = {}
    bins: dict[int, list[tuple[int, int]]] = {}
    for r in packed:
        ids.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
        bins.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i, want in enumerate(reference_ids(odd_texts)):
        data = b"".join(ids[i][k] for k in sorted(ids[i]))
        assert np.frombuffer(data, "<u4").tolist() == [*want, 0]
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(n for parts in bins.values() for _, n in parts)
    assert len(bins) <= total / 56 + 1


def brute_force_groups(texts, size, percent):
    """Set sizes, smallest reachable row and linked rows of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    alike = lambda a, b: bool(a & b) and 100 * len(a & b) >= percent * len(a | b)
    links = [{j for j, b in enumerate(sets) if j != i and alike(a, b)} for i, a in enumerate(sets)]
    label, changed = list(range(len(texts))), True
    while changed:
        least = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
        label, changed = least, least != label
    return [len(s) for s in sets], label, links


@pytest.mark.parametrize("part_nodes", [components.PART_NODES, 7])
@pytest.mark.parametrize(("find", "size", "percent"), [(near_duplicates.near_duplicate_groups, 3, 90), (signature_copies.signature_groups, 4, 80)])
def test_groups_of_near_copies_equal_brute_force(spark, monkeypatch, part_nodes, find, size, percent):
    monkeypatch.setattr(components, "PART_NODES", part_nodes)
    draw = random.Random(7)
    base = words(draw, 60)
    texts = [None, "", "  ", "solo", "Solo", "solo", "a b", "A  b"]
    for _ in range(60):  # edited copies: some near enough to each other, some not
        copy = list(base)
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(60)] = "edited" + str(draw.random())
        texts.append(" ".join(copy))
    texts += [" ".join(words(draw, 50)) for _ in range(20)]
    sizes, label, links = brute_force_groups(texts, size, percent)
    got = find(table(spark, texts), words=size, percent=percent).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == list(zip(range(len(texts)), sizes, label, strict=True))
    assert all(r.linked_to in linked if linked else r.linked_to is None for r, linked in zip(got, links, strict=True))


def test_edited_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(8)
    text = words(draw, 150)
    texts = [" ".join(text)]
    for _ in range(120):  # nine edits each: no two copies are linked, but most share an edit with some other
        copy = list(text)
        for place in draw.sample(range(2, 148, 5), 9):
            copy[place] = f"edit{draw.randrange(20)}"
        texts.append(" ".join(copy))
    compared = []

    def counting(postings, percent, verified, *more):
        def counted(pairs):
            compared.append(pairs.count())
            return verified(pairs)

        return spanning_links(postings, percent, counted, *more)

    spanning_links = signature_copies.spanning_links
    monkeypatch.setattr(signature_copies, "spanning_links", counting)
    got = {r["doc_id"]: r["component_id"] for r in signature_copies.signature_groups(table(spark, texts), words=4).collect()}
    assert got == dict(enumerate(brute_force_groups(texts, 4, 80)[1]))
    assert compared[1] < 10 * len(texts)


def test_near_copies_of_chains_and_empty_tables(spark):
    draw = random.Random(8)
    chain = [words(draw, 80)]
    for _ in range(40):  # each text is near the one before it, and far from the first
        chain.append([*chain[-1][4:], *words(draw, 4)])
    texts = [" ".join(c) for c in chain]
    _, label, _ = brute_force_groups(texts, 4, 80)
    assert label == [0] * 41
    got = signature_copies.signature_groups(table(spark, texts), words=4).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == label
    for find in (near_duplicates.near_duplicate_groups, signature_copies.signature_groups):
        assert find(table(spark, [])).count() == 0
        assert [r.component_id for r in find(table(spark, [None, ""])).orderBy("doc_id").collect()] == [0, 1]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_signatures_within_the_distance_share_a_bucket(percent):
    index = signature_copies.Index.of(percent)
    draw = np.random.default_rng(3)
    for distance in (0, 1, index.distance // 2, index.distance, index.distance):
        one = draw.integers(0, 65536, (200, index.places)).astype(np.uint16)
        other = one.copy()
        for row in other:
            row[draw.permutation(index.places)[:distance]] ^= 1
        assert ((one != other).sum(1) == distance).all()
        assert (index.buckets(one) == index.buckets(other)).any(1).all()
    assert (index.buckets(one) == index.buckets(one[::-1])).mean() < 0.01


def test_component_labels_of_a_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(10, 20)] + [(99, i) for i in range(30, 40)] + [(5, 5), (7, 6), (6, 7)]
    got = {r.node: r.label for r in components.component_labels(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    assert got == {i: 10 for i in range(10, 21)} | {i: 30 for i in [*range(30, 40), 99]} | {6: 6, 7: 6}


def test_leaks_are_found_whole_and_edited(spark):
    draw = random.Random(11)
    items = [words(draw, 30) for _ in range(5)]
    edited = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    shorter = [w for i, w in enumerate(items[2]) if i % 7]
    texts = [None, "", " ".join(words(draw, 300))]
    texts += [" ".join(words(draw, 50) + part + words(draw, 50)) for part in (items[0], edited, shorter)]
    texts.append("%% ".join(items[3]).upper())
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert set(found) == {(3, 0), (4, 1), (5, 2), (6, 3)}
    assert found[3, 0] == found[6, 3] == 1 and found[4, 1] < 1
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_are_found_however_many_documents_share_the_edited_passage(spark):
    draw = random.Random(12)
    item = words(draw, 30)
    edited = [w if i % 5 else "other" for i, w in enumerate(item)]
    texts = [" ".join(words(draw, 20) + edited + words(draw, 20)) for _ in range(40)]
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(40)) and all(r.score >= 0.65 for r in found)


def test_benchmark_blocks_hold_every_item_once_without_a_global_order(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    benchmark = spark.createDataFrame([(i, f"some words of item {i}") for i in range(50)], "item_id long, text string")
    plans, frame = [], type(benchmark)
    fetch = frame.toPandas
    monkeypatch.setattr(frame, "toPandas", lambda df: plans.append(df._jdf.queryExecution().toString()) or fetch(df))
    blocks = [items.ids for items in decontamination._blocks(benchmark, "item_id", "text")]
    assert len(blocks) > 5 and sorted(sum(blocks, [])) == list(range(50))
    assert plans and not any("Window" in plan for plan in plans)


def plain_alignment(item, text):
    """Best local alignment, cell by cell."""
    row, best = [0.0] * (len(text) + 1), 0.0
    for word in item:
        new = [0.0]
        for j, other in enumerate(text):
            new.append(max(0.0, row[j] + (1 if word == other else -0.5), row[j + 1] - 0.5, new[-1] - 0.5))
        row, best = new, max(best, *new)
    return best


def test_no_alignment_exceeds_its_bound():
    draw = np.random.default_rng(5)
    items, texts = draw.integers(0, 12, (300, 15)), draw.integers(0, 20, (300, 30))
    scores, _ = decontamination.align(items, texts)
    assert scores.tolist() == [plain_alignment(i, t) for i, t in zip(items.tolist(), texts.tolist(), strict=True)]
    assert (scores <= decontamination.most(np.array([np.isin(i, t) for i, t in zip(items, texts, strict=True)]))).all()


@pytest.mark.parametrize("least", [0.3, 0.5, 0.7])
def test_leaks_equal_aligning_every_item_to_every_document(spark, monkeypatch, least):
    monkeypatch.setattr(decontamination, "PAIRS", 50)
    monkeypatch.setattr(decontamination, "CELLS", 500)
    draw = random.Random(21)
    items = [[f"w{draw.randrange(60)}" for _ in range(n)] for n in (1, 2, 2, 3, 4, 5, 8, 16, 32, 32, 90)]
    items += [["same", "phrase", *(f"w{draw.randrange(60)}" for _ in range(12))] for _ in range(10)]

    def edited(item):
        kind, every = draw.choice(["insert", "replace", "drop"]), draw.choice([2, 3, 5, 99])
        for i, word in enumerate(item):
            hit = i % every == every - 1
            yield from ([word, "foreign"] if kind == "insert" and hit else ["foreign"] if kind == "replace" and hit else [] if kind == "drop" and hit else [word])

    noise = lambda: [f"w{draw.randrange(400)}" for _ in range(draw.randrange(60))]
    texts = [[*noise(), *edited(draw.choice(items)), *noise(), *edited(draw.choice(items))] for _ in range(150)] + [["same", "phrase"] * 40, ["w1"], []]
    expected = {}
    for (d, text), (i, item) in product(enumerate(texts), enumerate(items)):
        score, n = plain_alignment(item, text), len(item)
        if score >= least * n and (score == n or score > (n + 1) / 2):
            expected[d, i] = pytest.approx(score / n)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, map(" ".join, texts)), benchmark, least).collect()
    assert len(found) == len(expected) > 150 and {(r.doc_id, r.item_id): r.score for r in found} == expected


def test_a_foreign_word_after_every_second_word_hides_no_item(spark):
    item = [f"w{i}" for i in range(32)]
    text = " ".join(w + " foreign" * (i % 2) for i, w in enumerate(item))
    found = decontamination.find_leaks(table(spark, [text]), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.item_id, r.end_word) for r in found] == [(7, 47)] and found[0].score > 0.75


def test_personal_data_equals_plain_regular_expressions(spark):
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0

    only = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(only(m)) <= 19 and luhn(only(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only(m)) <= 15),
    ]
    draw = random.Random(2)
    signs = ["a", "b-c", "x_y", "@", "@", ".", ".", "1", "22", "255", "256", "+", "-", " ", "(", "é", "\n", "😀", "4111 1111 1111 1111", "a@b.cd", "1.2.3.4", "+1 (325) 555-8094"]
    texts = [None, "", *("".join(draw.choice(signs) for _ in range(draw.randint(0, 25))) for _ in range(1500))]
    got = personal_data.find_spans(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        want = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0]))
        assert [(s.start, s.rank, s.end) for s in row.spans if s.rank < 4] == want


def test_checksums_context_and_masking(spark):
    texts = ["mail a@b.cd, IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32", "tel 030 1234567", "code 030 1234567", None]
    got = [r.text for r in personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["mail [email], IBAN [iban], GB83 WEST 1234 5698 7654 32", "tel [national_phone]", "code 030 1234567", None]


def test_account_numbers_end_where_their_country_says(spark):
    after = [" Please", " 2024", " BIC COBADEFF", ", then", " GB82 WEST 1234 5698 7654 32"]
    texts = [number + rest for number in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00") for rest in after]
    got = [r.text for r in personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["[iban]" + rest for rest in [*after[:4], " [iban]"]] * 2


def test_context_reaches_back_over_earlier_matches(spark):
    texts = ["tel 030 1234567, 030 7654321", "tel 030 1234567, 030 7654321, 030 1111111, 030 2222222", "030 1234567, 030 7654321"]
    got = [r.text for r in personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()]
    phone = "[national_phone]"
    assert got == [f"tel {phone}, {phone}", f"tel {phone}, {phone}, {phone}, 030 2222222", texts[2]]
    spans = [[(s.start, s.end) for s in r.spans] for r in personal_data.find_spans(table(spark, texts)).orderBy("doc_id").collect()]
    assert spans == [[(4, 15), (17, 28)], [(4, 15), (17, 28), (30, 41)], []]


def test_very_many_finds_in_one_text(spark):
    """Made-up addresses, and numbers that count only behind the word that names them."""
    n = 20_000
    texts = ["; ".join(f"user{i}@example.org" for i in range(n)), " ".join(f"{'phone' if i % 2 else 'x' * 50} 030 {i + 1234567}" for i in range(501))]
    rows = personal_data.find_spans(table(spark, texts)).orderBy("doc_id").collect()
    assert [(s.start, s.end) for s in rows[0].spans] == [m.span() for m in re.finditer(r"user[0-9]+@example\.org", texts[0])]
    assert [(s.start, s.end) for s in rows[1].spans] == [m.span(1) for m in re.finditer(r"phone (030 [0-9]+)", texts[1])]
    masked = [r.text for r in personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "; ".join(["[email]"] * n) and masked[1].count("[national_phone]") == 250


def test_url_rules(spark):
    pages = ["http://A.Net/x", "http://a.net", "https://m.example.net/en/1?q", "https://example.net/en", "http://b.org/fr/", "x", None, "http://notnet/", "http://a.net/x"]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"), (None, "block")], "rule string, verdict string")
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = [tuple(r)[1:] for r in urls.judge(rows, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.net", "/x", "net/", "block"), ("a.net", "", None, "allow"), ("m.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/en", "net/", "block"), ("b.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notnet", "/", None, "allow"), ("a.net", "/x", "net/", "block"),
    ]
    with pytest.raises(ValueError, match="slash"):
        urls.judge(rows, spark.createDataFrame([("a/b", "block")], "rule string, verdict string"))


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(4)
    codes = [draw.getrandbits(64) - 2**63 for _ in range(300)]
    codes += [codes[0]] * 20 + [codes[1] ^ 1, codes[1] ^ 6]
    rows = spark.createDataFrame([*enumerate(codes), (900, None)], "id long, code long")
    got = code_search.nearest_codes(rows, rows.where("id in (0, 1, 2)"), k=5).orderBy("query", "rank").collect()
    for q in (0, 1, 2):
        want = sorted(((codes[q] ^ c) & (2**64 - 1)).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q)[:5]
        assert [r.distance * 1000 + r.neighbour for r in got if r["query"] == q] == want
    assert code_search.nearest_codes(rows.limit(3), rows.limit(1), k=5).count() == 2


@pytest.mark.parametrize("width", [1, 2, 3])
def test_suffix_automaton_accepts_exactly_the_substrings(width):
    text = [1, 2, 1, 1, 2, 2, 1, 2]
    automaton = language.suffix_automaton(text, width)
    parts = {tuple(text[a:b]) for a in range(8) for b in range(a, 9)}
    for n in range(5):
        for path in product((1, 2), repeat=n):
            state = 1
            for s in path:
                state = int(automaton.moved(np.array([state], np.int32), np.array([s], np.int32))[0]) if state else 0
            assert (state > 0) == (path in parts)


@pytest.mark.parametrize(("lane", "width"), [(256, 7), (1, 7), (5, 3), (16, 1)])
def test_pieces_equal_those_of_a_plain_parse(monkeypatch, lane, width):
    monkeypatch.setattr(language, "LANE", lane)

    def parse(text: str, sample: str) -> int:
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample:
                size += 1
            count, at = count + 1, at + size
        return count

    samples = ["banana bandana ", "ab ba cab "]
    letters = "abcdn"
    number = {c: i for i, c in enumerate(letters, 1)} | {" ": 0}
    automata = [language.suffix_automaton([number[c] for c in s], min(width, len(letters) + 1)) for s in samples]
    model = language.LanguageModel(["x", "y"], letters, automata, np.ones(2))
    draw = random.Random(13)
    texts = ["bxanxa", "x", "xx", "x" + "banana bandana " * 20, *("x" + "".join(draw.choice("aabbnncdx ") for _ in range(draw.randint(0, 60))) for _ in range(300))]
    found = model.pieces(texts, model.symbols_of())[1]
    assert found[0][0] == 5
    for k, sample in enumerate(samples):
        assert found[k].tolist() == [parse(" ".join(t.split()) + " ", sample) for t in texts]


def test_languages_on_held_out_documents(spark, sf001):
    named = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert named.where("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_languages_with_more_letters_than_the_table_has(spark):
    """Made-up texts over two sets of 900 signs each."""
    draw = random.Random(31)
    signs = {"one": range(0x4E00, 0x4E00 + 900), "two": range(0x4E00 + 900, 0x4E00 + 1800)}
    rows = [(i, "".join(chr(draw.choice(signs[lang])) for _ in range(400)), lang) for i, lang in enumerate(["one", "two"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 60"))
    assert len(model.alphabet) > 1700
    named = {r.doc_id: r.lang_pred for r in language.predict(docs.where("doc_id >= 60"), model).collect()}
    assert named == {i: lang for i, _, lang in rows[60:]}


def test_language_of_odd_texts(spark, odd_texts):
    docs = table(spark, odd_texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa"))
    got = language.predict(docs, language.learn(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:5]] == ["und"] * 4 + ["aa"] and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.predict(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_languages_are_learnt_behind_a_common_header(spark):
    draw = random.Random(6)
    own = {"aa": ["wala", "wuli", "wola"], "bb": ["hexe", "hiqe", "hexi"]}
    body = lambda lang: " ".join(draw.choice(own[lang]) for _ in range(400))
    header = "printed by the same house " * 25
    docs = spark.createDataFrame([(i, header + body(lang), lang) for i, lang in enumerate(["aa", "bb"] * 5)], "doc_id long, text string, lang string")
    got = language.predict(table(spark, [body("aa"), body("bb")]), language.learn(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb"]


def test_boosted_trees_learn_a_rule_and_accept_one_label():
    x = np.random.default_rng(0).normal(size=(2000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((boosting.fit(x[:1500], y[:1500]).probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert boosting.fit(x[:5], np.ones(5)).probability(x[:2]).tolist() == pytest.approx([6 / 7] * 2)
    assert boosting.fit(x[:0], y[:0]).probability(x[:1]).tolist() == [0.5]


def test_quality_on_held_out_documents(spark, sf001, odd_texts):
    scored = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert scored.where("held_out").agg(F.avg(F.expr("int(quality = predicted)"))).first()[0] > 0.95
    docs = table(spark, odd_texts)
    model = quality.learn(docs, spark.createDataFrame([(0, 1), (7, 0), (None, 1), (8, None)], "doc_id long, quality int"))
    assert quality.score(docs, model).where("score between 0 and 1").count() == len(odd_texts)


def test_pseudo_likelihood_prefers_word_order_it_has_seen(spark, odd_texts):
    draw = random.Random(9)
    order = words(draw, 12)
    texts = [" ".join((order * 40)[draw.randrange(12) :]) for _ in range(60)]
    mixed = texts[0].split()
    draw.shuffle(mixed)
    weights = likelihood.learn(table(spark, texts))
    seen, shuffled = likelihood.score(table(spark, [texts[0], " ".join(mixed)]), weights).orderBy("doc_id").collect()
    assert seen.per_word > shuffled.per_word + 0.2
    got = likelihood.score(table(spark, odd_texts), weights).orderBy("doc_id").collect()
    assert got[0].per_word is None and got[0].log_likelihood == 0 and all(r.log_likelihood <= 0 for r in got)
    assert [r.n_words for r in got] == [len((t or "").split()) for t in odd_texts]


def test_rare_words_are_told_from_frequent_ones(spark):
    draw = random.Random(10)
    texts = [" ".join(draw.choice(["the house", "the garden", "the river"]) for _ in range(300)) for _ in range(40)]
    weights = likelihood.learn(table(spark, texts))
    encoder = ByteBpe(token_counts.vocabulary_path())
    line, at, _ = likelihood.tokens(encoder, [" the house the garden the river"])
    known = likelihood.log_likelihood(weights, line, at)[3]
    others = np.arange(0, 50_000, 7)
    others = others[~np.isin(others, line)]
    lines = np.tile(line, (len(others), 1))
    lines[:, at[3]] = others
    assert (likelihood.log_likelihood(weights, lines.ravel(), at[3] + len(line) * np.arange(len(others))) < known).all()


def test_every_token_is_hidden_once_in_training(spark):
    text = " ".join(f"{a}{b}" for a in VOWELS for b in VOWELS)
    changed = (likelihood.learn(table(spark, [text])) != likelihood.fresh_weights())[: len(likelihood.OFFSETS) * (likelihood.CLASSES + 1) * likelihood.WIDTH]
    changed = changed.reshape(len(likelihood.OFFSETS), likelihood.CLASSES + 1, likelihood.WIDTH).any(2)
    line, at, _ = likelihood.tokens(ByteBpe(token_counts.vocabulary_path()), [text])
    assert all(changed[k, line[at + o]].all() for k, o in enumerate(likelihood.OFFSETS))


def test_probabilities_and_a_training_step_equal_a_plain_version():
    line, at, _ = likelihood.in_line([np.array([5, 50_000, 5, 1369, 36, 5]), np.array([], np.int64), np.array([7])])
    start, base = likelihood.fresh_weights(), likelihood.BASE
    w = {name: values.astype(float) for name, values in likelihood._split(start).items()}
    slopes, logs = {name: np.zeros_like(values) for name, values in w.items()}, []
    for t in at.tolist():
        hidden = np.tanh(sum(w["seen"][k, line[t + o]] for k, o in enumerate(likelihood.OFFSETS)))
        a, b, c = line[t] // base**2, line[t] // base % base, line[t] % base
        back, log = np.zeros(likelihood.WIDTH), 0.0
        for k, (digit, begun) in enumerate([(a, 0), (b, 1 + a), (c, 1 + base + a * base + b)]):
            out = w["out"][:, k * base : (k + 1) * base]
            p = np.exp(hidden @ out + w["bias"][begun])
            p /= p.sum()
            log += np.log(p[digit])
            error = (p - np.eye(base)[digit]) / len(at)
            slopes["out"][:, k * base : (k + 1) * base] += np.outer(hidden, error)
            slopes["bias"][begun] += error
            back += out @ error
        for k, o in enumerate(likelihood.OFFSETS):
            slopes["seen"][k, line[t + o]] += back * (1 - hidden**2)
        logs.append(log)
    assert np.allclose(likelihood.log_likelihood(start, line, at), logs, atol=1e-4)
    trained = start.copy()
    likelihood.train(trained, np.zeros_like(start), line, at, rate=0.1)
    for name, values in likelihood._split(trained).items():
        assert np.allclose(values, w[name] - 0.1 * slopes[name] / np.sqrt(slopes[name] ** 2 + 1e-10), atol=1e-3)


def test_pseudo_likelihood_of_an_empty_table(spark):
    empty = table(spark, ["a"]).limit(0)
    assert likelihood.score(empty, likelihood.learn(empty)).count() == 0
