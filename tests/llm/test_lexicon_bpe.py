"""Encoding with a lexicon, held against the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabulary.llm import lexicon_bpe
from tabulary.llm.lexicon import Lexicon, write_lexicon
from tests.llm.rows import ODD, table


def test_the_lexicon_finds_each_word_and_no_other(tmp_path):
    rng = random.Random(1)
    words = {"".join(rng.choice("abcé ") for _ in range(rng.randint(1, 9))) for _ in range(3000)}
    stored = sorted(w.encode() for w in words)
    path = str(tmp_path / "words.arrow")
    write_lexicon(path, stored, pa.array([[i, i + 1] for i in range(len(stored))]))
    lexicon = Lexicon(path)
    asked = [*stored, *(w + b"a" for w in stored), *(w[:-1] for w in stored), b"", b"x" * 100]
    places = lexicon.places(pa.array([w.decode("latin-1").encode("latin-1") for w in asked], pa.binary()).cast(
        pa.large_binary()).view(pa.large_string()))
    at = {w: i for i, w in enumerate(stored)}
    assert places.tolist() == [at.get(w, -1) for w in asked]
    assert lexicon.ids.to_pylist()[7] == [7, 8]
    nodes = len({w[:n] for w in stored for n in range(len(w) + 1)})
    assert len(lexicon.final) < nodes / 2, "endings are shared"


def test_an_empty_lexicon(tmp_path):
    write_lexicon(str(tmp_path / "none.arrow"), [], pa.array([], pa.list_(pa.int32())))
    places = Lexicon(str(tmp_path / "none.arrow")).places(pa.array(["a", ""]))
    assert places.tolist() == [-1, -1]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / lexicon_bpe.TOKENIZER_FILE)
    reference = Tokenizer.from_file(path)
    rng = random.Random(3)
    signs = [*" \n\t\x0b\x1c\x85\xa0　aabbthe'sllß²½#.,!日本語ﬀ🙂", "\U000323b0", "՘", "<|endoftext|>", " the", " a", "  "]
    texts = [*ODD, "a<|endoftext|>", "the " * 9 + "end", *(
        "".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(1500))]
    vocabulary = lexicon_bpe.Vocabulary.load(path)
    for size in (0, 200):
        encoded = lexicon_bpe.encode_documents(table(spark, texts), vocabulary, lexicon_words=size)
        got = {r.doc_id: (r.ids, r.text) for r in lexicon_bpe.decode_documents(encoded, vocabulary).collect()}
        for i, text in enumerate(texts):
            ids = reference.encode(text or "", add_special_tokens=False).ids
            assert got[i] == (ids, reference.decode(ids, skip_special_tokens=False)), repr(text)


def test_long_texts_are_cut_where_words_meet(monkeypatch):
    monkeypatch.setattr(lexicon_bpe, "SECTION", 10)
    text = "one  two three\n four   five six seven" * 5
    parts = list(lexicon_bpe.sections(text))
    assert len(parts) > 5 and "".join(parts) == text
    assert all(p[0] == " " and not p[1].isspace() for p in parts[1:])


def test_words_are_merged_together_as_each_alone():
    path = str(Path(os.environ["TOKENIZER_DIR"]) / lexicon_bpe.TOKENIZER_FILE)
    vocabulary, reference = lexicon_bpe.Vocabulary.load(path), Tokenizer.from_file(path)
    rng = random.Random(7)
    words = ["", "\n", "\n\nab", " ", "x\r\n", " x\t\n", "'s", " " + "abcdetion" * 2000, "é" * 5000, *(
        rng.choice(["", " x", " "]) + "".join(rng.choice("aeinst'.1é\n") for _ in range(rng.randint(0, 9)))
        for _ in range(3000))]
    assert vocabulary.encode_words(words).to_pylist() == [reference.encode(w).ids for w in words]


def test_long_words_take_time_in_proportion():
    vocabulary = lexicon_bpe.Vocabulary.load()
    word = "".join(np.random.default_rng(0).choice(list("abcdetion"), 300_000))
    assert len(vocabulary.encode(word)[0]) > 50_000


def test_no_documents(spark):
    vocabulary = lexicon_bpe.Vocabulary.load()
    encoded = lexicon_bpe.encode_documents(table(spark, []), vocabulary)
    assert lexicon_bpe.decode_documents(encoded, vocabulary).collect() == []
