import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest

from treevote.llm import line_crf, packing, quality_cnn, winnowing
from treevote.llm.text_batches import NOT_SPACE, gram_hashes, words

# Texts made up for the tests; the schema has a column whose name an operator uses itself.
SCHEMA = "doc_id long, text string, score string"
LONG = "One two three four five six seven eight nine ten eleven. " * 3000
TEXTS = [None, "", " \n\t ", "word", "Ünïcode wörds hère\nand here", "same line\nsame line\n\nlast", "a b c d e f g h a b c d e f g h i", LONG, LONG]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None)], SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark):
    good = [(i, f"Plain sentences of number {i} follow here.\nThey end as they should, with words.", "x") for i in range(60)]
    poor = [(100 + i, f"menu{i} | home | about | links\nnext{i} | more | buy | cart", "x") for i in range(60)]
    labels = [(i, int(i < 100)) for i, _, _ in good + poor] + [(5, None), (None, 1), (7, 3)]
    return spark.createDataFrame(good + poor, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_word_hashes_depend_on_the_word_alone():
    texts = [b"alpha beta", b"beta", b"", b"ALPHA"]
    bounds = np.cumsum([0, *map(len, texts)])
    found = words(np.frombuffer(b"".join(texts), np.uint8), bounds, NOT_SPACE, lower=True)
    assert found.first.tolist() == [0, 2, 3, 3, 4]
    assert found.hash[1] == found.hash[2] and found.hash[0] == found.hash[3] and found.hash[0] != found.hash[1]
    assert len(gram_hashes(found.hash, 5)) == 0


def test_line_counts_match_a_plain_count(spark, docs):
    field = line_crf.LineField(np.eye(1, 9)[0], np.zeros((2, 2)))
    for row in line_crf.mark_lines(docs, field).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = defaultdict(list)
        for i in range(len(found) - 7):
            windows[tuple(found[i : i + 8])].append(i)
        repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.content_share == (1.0 if found else 0.0)
        assert row.score == "x"


def test_viterbi_finds_the_best_of_all_sequences():
    draw = np.random.default_rng(1)
    for size in (1, 2, 5):
        scores, moves = draw.normal(size=size), draw.normal(size=(2, 2))
        value = {}
        for code in range(2**size):
            kinds = [code >> k & 1 for k in range(size)]
            value[tuple(kinds)] = sum(s for s, k in zip(scores, kinds, strict=True) if k) + sum(moves[a, b] for a, b in zip(kinds, kinds[1:], strict=False))
        assert tuple(line_crf.viterbi(scores, moves, np.array([0, size])).astype(int)) == max(value, key=value.get)


def test_line_field_separates_menus_from_prose(labelled):
    docs, labels = labelled
    kept = line_crf.keep_content(docs, line_crf.train(docs, labels), min_words=5).collect()
    assert {r.doc_id < 100 for r in kept if r.kept} == {True} and sum(r.kept for r in kept) == 60


def test_line_field_marks_the_menu_around_an_article(spark, labelled):
    docs, labels = labelled
    field = line_crf.train(docs, labels)
    menu, prose = "home | about | links | shop", "the cat sat on the mat and looked at the rain for a while."
    pages = [[menu] * 3 + [prose] * 4 + [menu.upper()] * 2, [prose] * 3, [menu] * 3, [prose, menu, menu, menu]]
    pages = [[f"{k} {line}" if line == menu else f"Here {k} {line}" for k, line in enumerate(page)] for page in pages]
    frame = spark.createDataFrame([(i, "\n".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    share = {r.doc_id: r.content_share for r in line_crf.mark_lines(frame, field).collect()}
    for i, page in enumerate(pages):
        content = [len(line.split()) * line.startswith("Here") * ("|" not in line) for line in page]
        assert share[i] == pytest.approx(sum(content) / sum(len(line.split()) for line in page))


def test_joined_pieces_hold_every_line_once():
    first = np.array([0, 5, 5, 6, 30])
    order, begin = line_crf.join_pieces(first)
    assert sorted(order.tolist()) == list(range(30)) and begin[0] == 0 and begin[-1] == 30 and (np.diff(begin) > 0).all()
    order, begin = line_crf.join_pieces(np.array([0, 0]))
    assert len(order) == 0 and begin[-1] == 0


def test_byte_network_separates_menus_from_prose(labelled, docs):
    train, labels = labelled
    net = quality_cnn.train(train, labels)
    scores = {r.doc_id: r.score for r in quality_cnn.score_quality(train, net).collect()}
    assert np.mean([(s > 0.5) == (i < 100) for i, s in scores.items()]) > 0.95
    odd = quality_cnn.score_quality(docs, net).collect()
    assert len(odd) == len(TEXTS) + 1 and all(0 <= r.score <= 1 for r in odd)


def test_byte_network_pools_over_the_whole_text():
    draw = np.random.default_rng(3)
    net = quality_cnn.ByteNetwork(draw.normal(size=(8, 256, 16)).astype(np.float32), np.zeros(16, np.float32), np.ones(16, np.float32), 0.0)
    text = draw.integers(0, 256, 40_000).astype(np.uint8)
    peak, place = quality_cnn._peaks(net, text)
    answers = sum(net.tables[k][text[k : k + len(text) - 7]] for k in range(8))
    assert np.allclose(peak, answers.max(axis=0), atol=1e-4) and (place == answers.argmax(axis=0)).all()


def test_models_without_labels_treat_documents_alike(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert len({r.score for r in quality_cnn.score_quality(docs, quality_cnn.train(docs, none)).collect()}) == 1
    assert all(r.content_share in (0, 1) for r in line_crf.mark_lines(docs, line_crf.train(docs, none)).collect())


@pytest.mark.parametrize("block_chars", [1, 10**6])
def test_winnowing_matches_a_search_for_every_window(spark, block_chars):
    draw = np.random.default_rng(5)
    vocabulary = ["ab", "cd", "Ef", "é", "9"]
    items = [(i, " ".join(draw.choice(vocabulary, size))) for i, size in enumerate([12, 15, 10, 3, 11])] + [(9, None), (10, "..."), (2, "Ab cd")]
    texts = [(i, ", ".join(draw.choice(vocabulary, 200)) + " " + items[i % 3][1]) for i in range(12)] + [(50, None), (51, ""), (52, "AB-CD"), (52, "AB-CD")]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: pattern.findall((text or "").replace("E", "e").replace("A", "a").replace("B", "b").replace("C", "c").replace("D", "d"))
    expected = Counter()
    for i, text in texts:
        found, hit, ids = split(text), set(), set()
        for item, passage in items:
            wanted = split(passage)
            n = min(10, len(wanted))
            for k in range(len(wanted) - n + 1 if n else 0):
                for at in range(len(found) - n + 1):
                    if found[at : at + n] == wanted[k : k + n]:
                        hit.update(range(at, at + n))
                        ids.add(str(item))
        expected[i, len(found), tuple(sorted(hit)), tuple(sorted(ids))] += 1
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = winnowing.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in rows) == expected


def test_winnowing_without_items_finds_nothing(spark, docs):
    rows = winnowing.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(rows) == len(TEXTS) + 1 and not any(r.hit_words or r.item_ids for r in rows)


def test_balance_fills_all_but_one_sequence():
    draw = np.random.default_rng(2)
    sizes = [int(n) for n in draw.integers(1, 300, 200)]
    filled, covered = Counter(), defaultdict(list)
    for document, start, length, sequence, offset in sorted(packing.balance(sizes, 64), key=lambda p: (p[3], p[4])):
        assert offset == filled[sequence]
        filled[sequence] += length
        covered[document] += range(start, start + length)
    assert all(sorted(covered[i]) == list(range(n)) for i, n in enumerate(sizes))
    assert max(filled.values()) <= 64 and len(filled) == -(-sum(sizes) // 64)


def test_packed_ids_are_those_of_the_tokenizer(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    end_inside = (1000, "a <|endoftext|> b<|endoftext|>")
    docs = docs.unionByName(spark.createDataFrame([(*end_inside, "x")], SCHEMA))
    rows = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).where("doc_id is not null").collect()
    ids = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(ids[row.doc_id]) and row.score == "x"
        ids[row.doc_id] += struct.unpack(f"<{row.length}I", row.ids)
    assert dict(ids) == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in [*enumerate(TEXTS), end_inside]}
