import re
from collections import Counter

import regex

from lakescout.llm import queries
from lakescout.llm.quality import BOILERPLATE_PHRASES, assess_quality, clean_documents
from tests.comparison import as_dicts, assert_same_rows, get_query_plan, read_table_rows
from tests.llm.corpus import (
    add_conflicting_keys,
    document,
    documents,
    numbered,
    edge_case_documents,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(row: dict) -> dict:
    text = row["text"] or ""
    words = WORD_PATTERN.findall(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def plain_line_passes(line: str) -> bool:
    num_words = len(WORD_PATTERN.findall(line))
    num_separators = sum(map(line.count, ["|", "•", "·", "›", " > ", " » ", " / "]))
    boilerplate_chars = sum(
        line.lower().count(phrase) * len(phrase) for phrase in BOILERPLATE_PHRASES
    )
    sentence_end_flags = (
        word.rstrip("\"'”’»)]").endswith((*".!?…",))
        for word in WORD_PATTERN.findall(line)
    )
    other_script_match = regex.search(
        r"(?![.!?])[\p{STerm}\p{Thai}\p{Lao}\p{Tibetan}]", line
    )
    return not num_words or not (
        num_separators >= max(2, num_words / 4)
        or (num_words <= 25 and 4 * boilerplate_chars >= len(line.strip(" ")))
        or not (any(sentence_end_flags) or other_script_match)
        or 3 * len(re.findall(r"[!?#*$%&<>~^=_]{2,}", line)) >= num_words
    )


def plain_verdict(row: dict) -> dict:
    text = row["text"] or ""
    clean_text = "\n".join(filter(plain_line_passes, text.split("\n")))
    is_kept = not plain_counts(row)["base_failed"] and 100 * len(
        clean_text
    ) >= 60 * len(text)
    return {"doc_id": row["doc_id"], "kept": is_kept, "clean_text": clean_text}


def test_clean_text_and_verdicts_match_reference(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents") + edge_case_documents()
    result_df = assess_quality(documents(spark, rows).repartition(8))
    assert_same_rows(
        result_df.select("doc_id", "kept", "clean_text"), list(map(plain_verdict, rows))
    )


def test_keeps_non_latin_prose_and_prose_containing_boilerplate_phrases(spark):
    texts = [
        "آج صبح موسم بہت اچھا تھا اور ہم سب باغ میں سیر کے لیے گئے۔",
        "Այսօր առավոտյան եղանակը շատ լավ էր և մենք բոլորս գնացինք այգի զբոսնելու։",
        "วันนี้ อากาศ ดีมาก เรา จึง ไป เดินเล่น ที่ สวน ใกล้ บ้าน",
        "The court held that the company had broken its own privacy policy when it sold the data.",
    ]
    assert_same_rows(
        clean_documents(documents(spark, numbered(texts))), numbered(texts)
    )


def test_counts_match_reference_on_sample_tables(spark, medium_tables):
    expected = list(map(plain_counts, read_table_rows(medium_tables, "documents")))
    result_df = queries.quality_verdicts(spark, medium_tables)
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert result_df.filter("kept").count() > 0.8 * len(expected)
    assessed_df = assess_quality(queries.read_documents(spark, medium_tables))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(assessed_df))


def test_counts_match_reference_on_edge_cases(spark):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "a b\n \n \na b\na b \n<|>",
    ]
    rows = edge_case_documents() + numbered(repetitive_texts)
    expected = list(map(plain_counts, rows))
    result_df = assess_quality(documents(spark, rows, clashing=True))
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_each_rule_removes_matching_lines(spark):
    body = [
        generate_text(1, 120),
        "",
        'She asked: "Is it late?"',
        "It rained. Then",
        "雨が降った。",
    ]
    navigation = ["Home | News | About us | Contact.", "Start > Shop > Shoes"]
    boilerplate = ["This site uses cookies.", "© 2020 Acme. All Rights Reserved."]
    punctuation = ["Latest posts", "BUY!! NOW!! CHEAP!!", "one### two.$$$ three."]
    text = "\n".join([*navigation, *body[:2], *punctuation, *body[2:], *boilerplate])
    (actual,) = as_dicts(assess_quality(documents(spark, numbered([text]))))
    assert actual["clean_text"] == "\n".join(body)
    assert [actual[f"n_{rule}_lines"] for rule in ("navigation", "boilerplate")] == [
        2,
        2,
    ]
    assert actual["n_punctuation_lines"] == 3 and actual["kept"]


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(generate_text(9, 40).split())
    rows = numbered(
        [
            f"{menu}\n{generate_text(1, 200)}",
            f"{menu}\n{generate_text(2, 20)}",
            generate_text(3),
            None,
        ]
    )
    cleaned_df = clean_documents(documents(spark, rows, clashing=True))
    assert_same_rows(
        cleaned_df, add_conflicting_keys([document(0, generate_text(1, 200)), rows[2]])
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
    assert clean_documents(documents(spark, [])).isEmpty()
