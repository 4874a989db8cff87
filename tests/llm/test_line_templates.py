"""Tests for template-based line deduplication. All boilerplate is synthetic."""

import pytest

from tests.llm.corpus import (
    make_documents_df,
    has_unchanged_extra_columns,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan
from tickwatch.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)

TREE = TemplateTree(min_documents=3)
NAMES = ["ana", "bo", "cy", "dee", "eli", "fay"]


def make_page_lines(number):
    return [
        f"Posted by {NAMES[number]} in the forum",
        generate_text(number, 30),
        "",
        f"Page {number}  of\t{7 * number}\r",
        f"It was {generate_text(100 + number, 4, vocabulary=10**9)}",
        f"{number} {number + 1}.5",
        "All rights reserved",
    ]


PAGES = [(number, "\n".join(make_page_lines(number))) for number in range(6)]


def test_generalises_variable_fields_but_not_prose_or_numeric_lines(spark):
    assert_rows_equal(
        find_recurring_templates(make_documents_df(spark, PAGES), TREE),
        [
            ("Posted by <*> in the forum", 6, 6),
            ("Page <*> of <*>", 6, 6),
            ("All rights reserved", 6, 6),
        ],
    )


def test_keeps_recurring_lines_only_in_first_document(spark, either_scale):
    result_df = drop_template_lines(
        make_documents_df(
            spark, [*PAGES, (9, PAGES[0][1]), (None, "All rights reserved")]
        ),
        TREE,
    )
    stripped_rows = [
        (
            n,
            "\n".join(make_page_lines(n)[line_no] for line_no in (1, 2, 4, 5)),
            [0, 3, 6],
        )
        for n in range(1, 6)
    ]
    expected = [(*PAGES[0], []), (9, PAGES[0][1], []), *stripped_rows, (None, "", [0])]
    assert_rows_equal(result_df.select("doc_id", "text", "dropped_lines"), expected)
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "tree", [TREE, TemplateTree(constant_share=1e-4, min_documents=3)]
)
def test_templates_in_same_leaf_stay_distinct_and_can_be_dropped_from_all_documents(
    spark, tree
):
    rows = [
        (n, f"Click here to greet {name} now\nClick here if {name} left us")
        for n, name in enumerate(NAMES)
    ]
    rows.append(
        (6, "Click here , said the sign\n" + "Click here to greet all now\n" * 20_000)
    )
    result_df = drop_template_lines(make_documents_df(spark, rows), tree, False)
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [*((n, "") for n in range(6)), (6, "Click here , said the sign\n")],
    )


def nickname(number):
    return "".join("abcdefghij"[int(digit)] for digit in f"{number:04}")


def test_duplicates_and_frequent_line_do_not_mask_other_templates_in_same_leaf(spark):
    texts = [f"Posted by {nickname(n)} in the forum" for n in range(12)]
    texts += ["Posted by our staff this morning"] * 100
    texts += [f"Posted by a guest last night\n{nickname(n)}" for n in range(100)]
    assert_rows_equal(
        find_recurring_templates(make_documents_df(spark, enumerate(texts))),
        [
            ("Posted by <*> in the forum", 12, 12),
            ("Posted by a guest last night", 100, 100),
        ],
    )


def test_finds_templates_with_low_relative_frequency_in_leaf(spark):
    suffixes = [f"on{nickname(n)} at{nickname(n)} in{nickname(n)}" for n in range(300)]
    texts = [
        f"Posted by {nickname(n)} {suffixes[n % 8 if n < 80 else n]}"
        for n in range(300)
    ]
    expected = [(f"Posted by <*> {suffix}", 10, 10) for suffix in suffixes[:8]]
    assert_rows_equal(
        find_recurring_templates(make_documents_df(spark, enumerate(texts))), expected
    )


def test_token_can_be_constant_in_one_template_and_variable_in_another(spark):
    texts = [f"Posted by ana on this page\n{nickname(n)}" for n in range(20)]
    texts += [
        f"Posted by {author} in the forum"
        for author in ["ana", *map(nickname, range(9))]
    ]
    assert_rows_equal(
        find_recurring_templates(make_documents_df(spark, enumerate(texts))),
        [
            ("Posted by ana on this page", 20, 20),
            ("Posted by <*> in the forum", 10, 10),
        ],
    )


def test_long_line_in_two_texts_is_deduplicated_only_on_exact_word_match(spark):
    long_line = "Anyone may copy and share this small program"
    short_line = "Nobody may sell this small program alone"
    rows = [
        (1, f"{long_line}\n{short_line}\n{long_line} 1 time"),
        (2, f"{short_line}\n {long_line.replace(' ', '  ')}\r\n{long_line} 2 time"),
    ]
    rows.append((3, rows[0][1]))
    result_df = drop_template_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "dropped_lines"), [(1, []), (2, [1]), (3, [])]
    )


def test_edge_case_rows_and_duplicate_documents_are_unchanged(spark):
    rows = edge_case_rows() + [
        (500 + copy_no, "The same line\nand another") for copy_no in range(20)
    ]
    result_df = drop_template_lines(
        make_documents_df(spark, rows).selectExpr(
            "*", "1 AS dropped_lines", "1 AS dropped"
        ),
        TREE,
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "dropped_lines"),
        [(*row, []) for row in rows],
    )
    assert has_unchanged_extra_columns(result_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_documents_df(spark, [])).isEmpty()
