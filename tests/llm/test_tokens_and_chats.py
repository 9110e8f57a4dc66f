"""Encoding, packing and chat formatting: exact agreement with the library, and exact round trips."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm.bpe import decode_ids, encode_texts
from eventlake.llm.chat_format import escape, format_conversations, marked_turns, read_marked_turns, unescape
from eventlake.llm.lexicon import Lexicon, build_lexicon
from eventlake.llm.packing import pack_documents

TEXTS = [
    None, "", " ", "Hello world, it's the world's\n\n  best   text \n x", "a<|endoftext|>b  <|endoftext|>", "é漢字 ١٢ ՘ᲀ \x1c\x85\xa0 z",
    " \n \n foo", "tab\t end ", "the world " * 20_000, " " * 3000 + "x" * 3000, "Hello world", "\x00 zero \x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_agrees_with_the_library(docs, vocabulary, expected):
    rows = decode_ids(encode_texts(docs, vocabulary, lexicon_words=5), vocabulary).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.ids == expected[r.doc_id] and r.decoded == (TEXTS[r.doc_id] or "")
    together = encode_texts(docs, vocabulary, decode=True).collect()
    assert sorted((r.doc_id, r.decoded) for r in together) == sorted((r.doc_id, r.decoded) for r in rows)
    assert encode_texts(docs.filter("false"), vocabulary).count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "abs", "tabs", "tab", "é", "stab"])}
    np.save(tmp_path / "words.npy", build_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "words.npy"))
    ranks = lexicon.ranks([*words, b"", b"t", b"abst", b"x" * 40])
    assert sorted(ranks[: len(words)]) == list(range(len(words))) and set(ranks[len(words) :]) == {-1}
    assert [lexicon.tokens(r).tolist() for r in ranks[: len(words)]] == list(words.values())


@pytest.mark.parametrize("window", [7, 1024])
def test_packing_keeps_every_token_once(docs, vocabulary, expected, window):
    pieces = pack_documents(docs.filter("doc_id <> 3"), vocabulary, window=window).collect()
    by_doc: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.doc_tokens == len(expected[p.doc_id]) + 1
        ids.extend(np.frombuffer(p.ids, "<u4").tolist())
        assert len(p.ids) == 4 * p.length
    assert by_doc == {i: [*ids, 0] for i, ids in expected.items() if i != 3}
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled))) and all(filled[s] == window for s in list(filled)[:-1])
    assert pack_documents(docs.filter("false"), vocabulary).count() == 0


# Made-up turns; some imitate the template's own marks.
TURNS = [(1, t, "user" if t % 2 == 0 else "assistant", f"turn {t} <|im_end|>\\<|") for t in range(75)] + [
    (2, None, None, None), (2, 0, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, 1, "odd\nrole", "x"),
]


def test_conversations_can_be_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = format_conversations(turns).collect()
    for conv in (1, 2, None):
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.position)
        wanted = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == conv))
        assert read_marked_turns("".join(r.piece for r in own)) == [(role, text) for _, role, text in wanted]
        assert [unescape(r.piece[r.text_start : r.text_end]) for r in own] == [text for _, _, text in wanted]
        assert not any(r.rewrites_history for r in own)
    assert format_conversations(turns.filter("false")).count() == 0


def test_templates_that_rewrite_history_are_found(spark):
    def latest_marked(messages):  # marks the last turn only, so each turn changes the one before
        return "".join(f"{role}: {text}\n" for role, text in messages[:-1]) + f"> {messages[-1][0]}: {messages[-1][1]}\n"

    turns = spark.createDataFrame(TURNS[:3], "conv_id long, turn long, role string, text string")
    rows = sorted(format_conversations(turns, latest_marked).collect(), key=lambda r: r.position)
    assert [r.rewrites_history for r in rows] == [False, True, True]


def test_templates_see_the_whole_conversation(spark):
    def system_in_latest_turn(messages):  # puts the first message before the last one, and insists on alternating roles
        (_, system), *others = messages
        assert [role for role, _ in others] == [("user", "assistant")[i % 2] for i in range(len(others))]
        return "".join(f"{role}: {text}\n" for role, text in others[:-1]) + "".join(f"[{system}] {role}: {text}\n" for role, text in others[-1:])

    def total_first(messages):  # the beginning changes with turn 50
        return ("long\n" if len(messages) > 50 else "short\n") + "".join(f"{role}: {text}\n" for role, text in messages)

    # Made-up turns.
    rows = [(1, 0, "system", "be brief")] + [(1, t, ("assistant", "user")[t % 2], f"turn {t}") for t in range(1, 80)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    last = max(format_conversations(turns, system_in_latest_turn).collect(), key=lambda r: r.position)
    assert last.piece == "assistant: turn 78\n[be brief] user: turn 79\n" and last.rewrites_history
    assert [r.position for r in format_conversations(turns, total_first).collect() if r.rewrites_history] == [50]


def test_escaping_is_reversible_and_hides_marks():
    for text in ("<|im_end|>", "\\<|", "<\\|", "\\\\", "<<||", "a\\\n"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)
    assert read_marked_turns(marked_turns([("a\nb\\", "x\ny")])) == [("a\nb\\", "x\ny")]
