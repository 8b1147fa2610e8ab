"""Aligned tokens against an alignment of whole texts, and fragments joined in any order."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from conftest import frame

from duet.llm.token_alignment import FIRST_VOCABULARY, SECOND_VOCABULARY, Fragment, align_documents

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")


def whole_text_groups(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """Groups of each text, from both tokenizers over the whole text at once."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers
    first, second = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, FIRST_VOCABULARY)), SentencePieceProcessor(model_file=os.path.join(TOKENIZER_DIR, SECOND_VOCABULARY))
    first.encode_special_tokens = True
    letters = {pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b for b in range(128)}
    for b in range(0x80, 0x800):  # two-byte characters give the letters of the remaining bytes up to 0xDF
        letters |= dict(zip(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0], chr(b).encode()))
    for c in "ࠀ￿\U00010000\U000fffff\U00100000က 　䀀倀怀瀀耀退ꀀ뀀쀀퀀\U00040000\U00080000":
        letters |= dict(zip(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0], c.encode()))
    out = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        parts = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in parts]
            last = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append(tuple([i for i, e in zip(ids, side) if last < e <= end] for ids, side in zip((a, b), ends)))
                last = end
        out.append(groups)
    return out


@pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set")
def test_texts_equal_their_alignment_as_a_whole(spark):
    rng = random.Random(5)
    words = ["the", "Tokenizers", "über", "naïve", "12345", "x=1;", "\n", "\t ", " ", "  ", "日本語テキスト", "🙂🙂", " ", "　", "don't", "<|endoftext|>", "<s>", "{\r\n}", "aaaaaaaaaaaaaaaaaaaaaaaa", "é"]
    texts = [None, "", " ", "  a", "a ", "▁literal", "word", "word", "one " * 3] + [rng.choice(["", " "]).join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += ["x" * 700, "日本" * 200]
    groups = whole_text_groups(texts)
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    held = Counter(link for found in links for link in found)
    top = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = {}
    for i, (g, found) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        expected[i] = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(), sum(n for link, n in found.items() if held[link] == top[link[0]]),
                       sum(n * held[link] for link, n in found.items()), hashlib.sha256(written.encode()).hexdigest() if g else "")
    docs = frame(spark, [(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    for range_bytes in (1 << 20, 40):  # with short ranges most texts are put together from fragments
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in align_documents(docs, range_bytes).collect()}
        assert got == expected
    assert align_documents(docs.limit(0)).count() == 0


def test_joining_fragments_is_associative():
    rng = random.Random(6)
    some = lambda: (tuple(rng.choices(range(9), k=rng.randrange(3))), tuple(rng.choices(range(9), k=rng.randrange(3))))
    for _ in range(500):
        x, y, z = (Fragment(some(), i, some(), []) if rng.random() < 0.5 else Fragment(some(), -1, ((), ()), []) for i in range(3))
        assert x.then(y).then(z) == x.then(y.then(z))
