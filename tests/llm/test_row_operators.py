"""Operators that treat each document on its own."""

import base64
import json
import os
import random
import re
from pathlib import Path

import tiktoken

from tabulary.llm import byte_bpe, personal_data, secret_scan
from tests.llm.rows import ODD, table


def found(df, column):
    return {r.doc_id: [(s.kind, (r.text or "")[s.start:s.end], s.plain) for s in r[column]] for r in df.collect()}


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark):
    ranks = byte_bpe.load_ranks(str(Path(os.environ["TOKENIZER_DIR"]) / byte_bpe.RANKS_FILE))
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    signs = " \n\t\x1c\x85\xa0aabbthe'sllß²½#.,!日本語ﬀ🙂 <|endoftext|>"
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts.append("".join(chr(rng.randrange(0x4E00, 0x6000)) for _ in range(20_000)))  # one piece
    documents = table(spark, texts)
    encoded = byte_bpe.encode_documents(documents, ranks)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: reference.encode_ordinary(t or "") for i, t in enumerate(texts)}
    data = {r.doc_id: bytes(r.data) for r in byte_bpe.decode_documents(encoded, ranks).collect()}
    assert data == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_memo_is_emptied_when_it_takes_too_many_bytes(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", 10_000)
    memo = byte_bpe.Memo(lambda n: "x" * n)
    assert [len(memo[n]) for n in range(2000)] == list(range(2000))
    assert sum(map(len, memo.values())) <= 10_000


def test_plain_identifiers_follow_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("ab@@..1_%-2 ") for _ in range(rng.randint(0, 24)))
        assert list(personal_data.emails(text)) == [m.span() for m in email.finditer(text)]
        assert list(personal_data.addresses(text)) == [m.span() for m in address.finditer(text)]


def test_disguised_identifiers_are_found_at_their_place(spark):
    # made-up people, numbers and addresses
    texts = ["mail jo.doe (at) example [dot] com now", "write jo at example dot co dot uk.", "іvan@exаmple.com",
             "call plus one three six six five five five one two three four", "card 4242 4242 4242 4242, 10.0.0.1",
             "we met at noon (at last) and saw one two three birds", *ODD]
    got = found(personal_data.personal_data(table(spark, texts)), "personal_data")
    assert got[0] == [("email", "jo.doe (at) example [dot] com", False)]
    assert got[1] == [("email", "jo at example dot co dot uk", False)]
    assert got[2] == [("email", "іvan@exаmple.com", False)]
    assert got[3] == [("phone", "plus one three six six five five five one two three four", False)]
    assert got[4] == [("card", "4242 4242 4242 4242", True), ("ip", "10.0.0.1", True)]
    assert not any(got[i] for i in range(5, len(texts)))


def test_addresses_may_mix_disguises():
    # made-up addresses
    for address in ("jane [at] example dot com", "jane@example dot com", "jane at example [dot] com",
                    "john dot doe at example dot com", "john [dot] doe at example.com", "j.doe (at) mail.example dot com"):
        text = f"write, {address}, or call"
        assert [text[a:b] for _, a, b in personal_data.find_personal_data(text)[1]] == [address]
    for text in ("look at example.com", "the dot com years", "a red dot at noon", "a dot " * 50_000):
        assert personal_data.find_personal_data(text) == ([], [])


def test_long_texts_with_many_identifiers():
    # made-up addresses; one look-alike letter makes the whole text be rewritten
    text = "a@b.cc 10.0.0.1 " * 20_000 + "іvan@example.com " + "0" * 5000 + "1.2.3.4"
    plain, hidden = personal_data.find_personal_data(text)
    assert len(plain) == 40_002 and plain[-1][0] == "ip"
    assert hidden == []
    _, hidden = personal_data.find_personal_data("a@b.cc " * 3 + "jo (at) ехample [dot] com, 1.2.3.4")
    assert hidden == [("email", 21, 46)]


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_encoded_secrets_are_confirmed_by_structure(spark):
    # made-up keys and tokens
    def encode(x):
        return base64.urlsafe_b64encode(x if isinstance(x, bytes) else json.dumps(x).encode()).decode().rstrip("=")

    key = base64.b64encode(der(0x30, der(2, b"\0"), *[der(2, bytes(range(1, 60)))] * 3)).decode()
    token = ".".join([encode({"alg": "HS256"}), encode({"sub": "nobody", "n": 12345}), encode(bytes(range(32)))])
    certificate = base64.b64encode(der(0x30, der(0x30, *[der(2, bytes(range(1, 60)))] * 3))).decode()
    texts = [f"key {key[:64]}\n{key[64:]} end", f"bearer {token}", f"public {certificate}", "x" * 90,
             "password = 'hunter22' and token:short", *ODD]
    more = [f"jwt={token}\nNext line", f"pem={key}\nNext line", f"{key[:64]}\n{key[64:]}\nend",
            "-----BEGIN PRIVATE KEY-----\\n" + f"{key[:64]}\\n{key[64:]}\\n-----END", "a/" * 4000 + "e." * 4000]
    got = found(secret_scan.secrets(table(spark, texts)), "secrets")
    assert got[0] == [("key", f"{key[:64]}\n{key[64:]}", False)]
    assert got[1] == [("token", token, False)]
    assert got[2] == got[3] == []
    assert got[4] == [("assign", "password = 'hunter22", True)]
    clean = [r.text for r in secret_scan.redact_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert clean[1] == "bearer [secret]" and clean[4] == "[secret]' and token:short" and clean[5:] == ODD

    got = [[(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)[1]] for text in more]
    assert got == [[("token", token)], [("key", key)], [("key", f"{key[:64]}\n{key[64:]}")],
                   [("key", f"{key[:64]}\\n{key[64:]}")], []]


def test_indented_and_quoted_keys_are_found_whole():
    # made-up keys
    def strings(*parts):
        return b"".join(len(p).to_bytes(4, "big") + p for p in parts)

    rsa = der(0x30, der(2, b"\0"), *[der(2, bytes(range(1, 60)))] * 3)
    ssh = (b"openssh-key-v1\0" + strings(b"none", b"none", b"") + (1).to_bytes(4, "big")
           + strings(bytes(range(51)), bytes(range(140))))
    for key in (rsa, ssh):
        encoded = base64.b64encode(key).decode()
        lines = [encoded[i:i + 64] for i in range(0, len(encoded), 64)]
        for gap in ("\n", "\n    ", "\r\n\t", "\n> ", '"\n  "', '\\n" +\n  "', "\\n  "):
            block = gap.join(lines)
            text = f"key: |\n    {block}\n    user\n    name\n\n{block}\nend"
            assert [text[a:b] for _, a, b in secret_scan.find_secrets(text)[1]] == [block, block], (gap, key)
            assert secret_scan.without_secrets(text) == "key: |\n    [secret]\n    user\n    name\n\n[secret]\nend"
