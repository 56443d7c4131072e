"""Word BPE, the tree of conversation beginnings and spelling variants against plain versions of the same rules."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcube.llm import spelling_variants as spelling
from starcube.llm import word_bpe
from starcube.llm.conversation_trie import conversation_trie, digest_ends

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# All texts are made up for the tests.
TEXTS = [
    "Hello WORLD, it's 2024!", "", None, " \n ", "ΟΔΟΣ Σ σίγμα", "Café İstanbul ǅ",
    "a<|endoftext|>b<|startoftext|><|endof", "𝔘𝔫𝔦 Ᲊᲊ \U00032000x", "ha" * 5000, "z" * 999,
    "".join(random.Random(1).choices("abcdefghij", k=100_000)), "Hello WORLD, it's 2024!",
]


@pytest.fixture(scope="module")
def vocabulary():
    return word_bpe.read_vocabulary(VOCABULARY)


def test_ids_and_decoded_texts_equal_the_tokenizer_librarys(spark, vocabulary):
    rows = [(i, t, "clash", b"clash") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids binary")
    library = Tokenizer.from_file(VOCABULARY)
    got = word_bpe.decode(word_bpe.encode(documents, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert len(got) == len(TEXTS)
    for row in got:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_characters_of_every_block_are_split_as_the_library_splits_them(vocabulary):
    library, split = Tokenizer.from_file(VOCABULARY), word_bpe.word_splitter(vocabulary.source)
    for block in range(0, 0x110000, 0x400):
        text = " a".join(chr(c) + "1" + chr(c) for c in range(block + 1, block + 0x400, 37) if not 0xD800 <= c < 0xE000)
        packed = word_bpe.merge_words([w.encode() for w in split(text)], vocabulary) if text else []
        assert np.frombuffer(b"".join(packed), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_an_empty_table_and_ids_outside_the_vocabulary(spark, vocabulary):
    assert word_bpe.encode(spark.createDataFrame([], "text string"), vocabulary).collect() == []
    odd = spark.createDataFrame([(b"\xff\xff\xff\xff\x00\x00\x00\x00",), (None,)], "ids binary")
    assert [r.decoded for r in word_bpe.decode(odd, vocabulary).collect()] == ["!", ""]


def test_vocabularies_whose_pieces_are_made_twice_are_refused(tmp_path):
    path = tmp_path / "vocabulary.json"
    path.write_text('{"added_tokens": [], "model": {"end_of_word_suffix": "", "vocab": {}, "merges": [["ab", "c"], ["a", "b"]]}}')
    with pytest.raises(ValueError, match="before its parts"):
        word_bpe.read_vocabulary(str(path))


def tree_of(conversations):
    """The nodes by the definition: every beginning with its members."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    nodes = {}

    def visit(node):
        below = [visit(child) for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(s for s, _ in below)
        leaves = sum(n for _, n in below) or 1
        parent = min(members[node[:-1]]) if node else None
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        nodes[min(members[node]), len(node)] = (parent, len(members[node]), len(children[node]), leaves, saved, ends)
        return saved, leaves

    visit(())
    return nodes


def nodes_of(conversations):
    nodes, ends = conversation_trie(conversations)
    lists = {r.key: r.sha256 for r in digest_ends(ends).collect()}
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, lists.get(r.key)) for r in nodes.collect()}
    assert len(found) == nodes.count()
    return found


def digested(nodes):
    return {k: (*v[:-1], hashlib.sha256(v[-1].encode()).hexdigest() if v[-1] else None) for k, v in nodes.items()}


def test_the_tree_has_every_beginning_with_its_sums(spark):
    # Made-up chats over few turns, so that many share a beginning or are equal.
    draw = random.Random(7)
    chats = {c * 7919: tuple((draw.choice("ua"), draw.choice(["one two", "three", "", "four\tfive  six"])) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))) for c in range(300)}
    rows = [(c, [{"role": r or None, "text": t or None} for r, t in turns] or None, "clash") for c, turns in chats.items()]
    conversations = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, key string").repartition(5)
    assert nodes_of(conversations) == digested(tree_of(chats))


def test_the_tree_of_no_conversations_is_empty_and_rows_without_id_are_left_out(spark):
    kind = "conv_id long, turns array<struct<role string, text string>>"
    assert nodes_of(spark.createDataFrame([], kind)) == {}
    rows = [(None, [("u", "x")]), (4, [("u", "x y")]), (4, [("u", "x y")]), (5, [None, ("u", "word " * 50_000)])]
    assert nodes_of(spark.createDataFrame(rows, kind)) == digested(tree_of({4: (("u", "x y"),), 5: (("", ""), ("u", "word " * 50_000))}))


def variants_of(counts, rarest=5, times=5):
    """Spelling variants by comparing all words."""

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    kept = {w: n for w, n in counts.items() if n >= rarest}
    around = {w: [v for v in kept if near(w, v)] for w in kept}
    best = {w: min(others, key=lambda v: (-kept[v], v)) for w, others in around.items() if others}
    form = {w: v for w, v in best.items() if kept[v] >= times * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(around[w]), kept.get(form.get(w))) for w, n in kept.items()}


@pytest.mark.parametrize("limit", [spelling.FILTER_BYTES, 400])
def test_spelling_variants_equal_those_of_comparing_all_words(spark, limit):
    draw = random.Random(3)
    words = {"".join(draw.choices("abÿß", k=draw.randint(4, 7))) for _ in range(700)} | {"x" * 70, "x" * 71, "x" * 69 + "y", "aabbcc", "abbcc"}
    counts = {w: 4 ** draw.randint(0, 9) + draw.randint(0, 1) for w in words}
    table = spark.createDataFrame([*counts.items(), ("", 9), (None, 9)], "word string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(table, limit=limit).collect()]
    assert len(got) == len(set(got)) and set(got) == variants_of(counts)
    assert any(form and root != form for _, form, root, *_ in got)


def test_words_are_runs_of_latin_letters_with_a_to_z_lower_cased(spark):
    texts = ["Straße STRASSE straße-Ärmel", "Ärmel_ärmeln", None, "", "word123words", "long" * 100_000]
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter({"straße": 2, "strasse": 1, "ärmeln": 1, "long" * 100_000: 1})
    assert dict(spelling.count_words(documents).collect()) == want
    assert spelling.spelling_variants(spelling.count_words(documents.where("false"))).collect() == []


def test_a_words_root_is_found_over_many_forms(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(21)], "word string, form string")
    assert {r.root for r in spelling.last_forms(forms).select(F.col("root")).collect()} == {"w21"}
