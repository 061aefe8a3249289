"""Quality rules, language identification, pieces and chat formatting on small made texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from deskware.llm import chat, language, pieces, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text: str | None) -> tuple:
    """The measures by plain definition."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            inside.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(inside))


def _texts() -> list[str | None]:
    rng = random.Random(5)
    made = [" ".join(rng.choice(["a", "the", "of", "é", "#b"]) + rng.choice(["", "\n", "\t"]) for _ in range(n))
            for n in (1, 4, 5, 6, 9, 30, 60, 200) for _ in range(4)]
    return [None, "", " \n\n ", "one", "a b c d e a b c d e", "same line\nsame line\n same line", "😀 x" * 20, *made]


def test_quality_measures_match_their_definition(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text in enumerate(texts):
        m = rows[i].measures
        n, chars, symbols, lines, repeated_lines, repeats = _measures(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_lines, m.n_dup_lines, m.n_repeat_words) == (
            n, chars, symbols, lines, repeated_lines, repeats)
        assert rows[i].base_failed == (n < 10 or 100 * repeats > 20 * n)
        assert not (rows[i].base_failed and rows[i].kept)


def test_quality_keeps_prose_and_refuses_symbols(spark):
    prose = "It was the best of times and it was also the worst of all times that anyone could remember."
    junk = "### *** %%% of### that*** is%%% no&&& text### but*** signs%%% all&&& the### way*** down"
    docs = spark.createDataFrame([(1, prose, "x"), (2, junk, "y")], "doc_id long, text string, measures string")
    assert [r.doc_id for r in quality.judged(docs).where("kept").collect()] == [1]
    assert quality.judged(docs.limit(0)).count() == 0


def test_stop_words_count_with_punctuation_and_in_long_texts_only(spark):
    names = " ".join(f"Name{i}" for i in range(60))
    texts = ["Seven ships reached port yesterday, carrying grain, timber, salt, (and) wine.",
             "Seven ships reached port yesterday carrying grain timber salt wine", names, names + " that, on. «und»"]
    rows = quality.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.measures.n_stop_words, r.kept) for r in rows} == {
        0: (1, True), 1: (0, True), 2: (0, False), 3: (3, True)}


def test_repeated_lines_count_by_their_length(spark):
    body = "It was the best of times and it was also the worst of all times that anyone in town could remember."
    texts = [f"Notice\n{body}\nNotice", f"{body}\nshort\n{body}\n{body}"]
    rules = tuple(r for r in quality.RULES if r.name == "repeated_lines")
    docs = quality.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    shares = {r.doc_id: r.measures.dup_line_chars / r.measures.line_chars for r in docs.collect()}
    assert shares[0] < rules[0].most < shares[1]
    assert [r.kept for r in quality.judged(spark.createDataFrame([(0, texts[0])], "doc_id long, text string")).collect()] == [True]


def test_languages_are_told_apart_on_held_out_texts(spark):
    vocabulary = {"xx": "kanu tiro mela poku sani", "yy": "strach blunz grofft pring dwelz", "zz": "ção não então põe maçã"}
    rng = random.Random(2)

    def text(lang: str) -> str:
        return " ".join(rng.choice(vocabulary[lang].split()) for _ in range(12))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(vocabulary) * 60)]
    odd = [(900, None, "xx"), (901, "12 34 !!", "yy"), (902, "", None), (903, text("zz"), None)]
    docs = spark.createDataFrame(rows[:120] + odd, "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ("xx", "yy", "zz")
    held = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identified(held, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[120:])
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "zz"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.identified(held, language.train(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_long_texts_are_scored_whole():
    text = "abcdé" * (language.BLOCK // 3)
    counts = language._text_counts(text)
    assert counts.sum() == sum(len(text) - k for k in range(3))


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(model_file):
    with open(model_file, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rng = random.Random(3)
    parts = ["a", "e", "the", "ing", " ", "  ", "\n", "▁", "é", "中", "😀", "</s>", "<0x0A>", "0", "***", "\x00", "--"]
    texts = ["", " ", "a" * 20000, "=" * 9999, *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500))]
    for text in texts:
        ids = encoder.library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_neighbours_are_checked_without_merging_them_anew(model_file, monkeypatch):
    with open(model_file, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rng = random.Random(5)
    known = [p for p in encoder.ids if len(p) < 6 and not p.startswith(pieces.SPACE)]
    pairs = [(a, rng.choice([a, rng.choice(known)])) for a in rng.choices(known, k=3000)]
    expected = [encoder.merged(a + b) == [a, b] for a, b in pairs]
    assert [encoder._fits(a, b) for a, b in pairs] == expected and len(set(expected)) == 2
    monkeypatch.setattr(encoder, "merged", None)
    text = "The weather was mild, and nobody minded walking."
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_encoded_columns(spark, model_file):
    # A column that shares a name with a result gives way to it.
    docs = spark.createDataFrame([(1, "It is so.", "x"), (2, None, "y"), (2, None, "y")], "doc_id long, text string, ids string")
    rows = pieces.encoded(docs, model_file).orderBy("doc_id").collect()
    assert rows[0].decoded == "It is so."
    assert [len(r.ids) // 4 for r in rows[1:]] == [2, 2]
    assert pieces.encoded(docs.limit(0), model_file).count() == 0


def test_chat_texts_survive_formatting(spark):
    # Made-up turns that quote the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] hi [/INST]"), (1, 1, "assistant", r"<\/s> and <\\/s> [\INST]"),
             (1, 2, "assistant", "<|image|> 😀"), (2, 0, None, None), (2, None, "assistant", "last")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.formatted(df.select("conv_id", "turn", "role", chat.text_parts().alias("parts")))
    rows = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [(r, t) for c, _, r, t in turns if c == 1]
    assert rows[1].loss_text == turns[1][3] + turns[2][3]
    assert [(t.role, t.text) for t in rows[2].turns] == [("", ""), ("assistant", "last")]
    assert rows[1].formatted.count("</s>") == 3
    assert chat.digests(df.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = [("text", "See ", None, None), ("image", None, "cat.png", 3), ("text", " and ", None, None),
             ("audio", None, "purr.wav", None)]
    df = spark.createDataFrame([(5, 0, "user", parts), (5, 1, "user", None)],
                               f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    row = chat.formatted(df).first()
    assert row.formatted == "[INST]user[/INST]See <|image|> and <|audio|></s>[INST]user[/INST]</s>"
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "cat.png", 768), ("audio", "purr.wav", 25)]
    assert row.attachment_tokens == 793


def test_control_strings_across_parts_are_escaped(spark):
    # Made-up parts that spell the end mark and a placeholder only when they stand together.
    parts = [("text", "a <", None, None), (None, "/s", None, None), ("text", "> b <|im", None, None), ("text", "age|>", None, None),
             ("image", None, "cat.png", 1), ("text", "<", None, None), ("text", None, None, None), ("text", "/s>", None, None)]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    row = chat.read_back(chat.formatted(df)).first()
    assert len(row.turns) == 1 and row.loss_text == "a </s> b <|image|><|image|></s>" and len(row.attachments) == 1
