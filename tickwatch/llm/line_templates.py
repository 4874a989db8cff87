"""Line deduplication with a log-template tree, using only DataFrame functions.

As in the Drain parser (He et al., 2017), each line is routed through a fixed-depth tree: first by token count,
then by its leading tokens. Tokens containing a digit are masked up front. Drain then merges the lines of a leaf
sequentially; here a token is constant if many distinct texts have it at the same position within the leaf, so the
result is order-independent and a skewed leaf needs only a plain aggregation. Matched lines are then removed from
their leaf and the rest are recounted, until no further recurring template is found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.rows import (
    WORD_PATTERN,
    document_key,
    pack_row,
    stored,
    materialise_result,
    text_key,
    unpack_row,
)
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.joins import skew_safe_join

WILDCARD = "<*>"

_LINE_COLUMNS = ("text_key", "line_no", "leaf", "n_tokens")
_TOKEN_COLUMNS = ("leaf", "place", "token")


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for parsing lines into templates and detecting recurring ones.

    `leading_tokens`: the number of tree levels below the token count.
    `constant_share`: the fraction of a leaf's distinct texts that must share a token for it to be constant. For a
    line too rare in its leaf to reach that, the fraction applies to the maximum number of texts that could share a
    template with it.
    `similarity`: the fraction of a line's non-leading tokens that must be constant for the others to become
    wildcards. A line below this threshold is its own template.
    `min_documents`: the minimum number of distinct texts that a recurring template must occur in.
    `long_line_tokens`: the minimum token count at which a verbatim match in two distinct texts counts as recurring.
    """

    leading_tokens: int = 2
    constant_share: float = 0.2
    similarity: float = 0.5
    min_documents: int = 10
    long_line_tokens: int = 8

    def __post_init__(self) -> None:
        if self.leading_tokens < 0 or self.min_documents < 2:
            raise ValueError(
                "leading_tokens must not be negative, and min_documents must be at least 2"
            )
        if not (0 < self.constant_share <= 1 and 0 < self.similarity <= 1):
            raise ValueError(
                "constant_share and similarity must be above 0 and at most 1"
            )
        if self.long_line_tokens < 1:
            raise ValueError("long_line_tokens must be positive")


def find_recurring_templates(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return (template, n_texts, n_lines) for the templates that `drop_template_lines` deduplicates."""
    counts = F.count_distinct("document.text").alias("n_texts"), F.count("*").alias(
        "n_lines"
    )
    templates = _assign_line_templates(documents, tree).groupBy("template").agg(*counts)
    return templates.filter(F.col("n_texts") > 1)


def drop_template_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove lines matching recurring templates from `text`, and add their 0-based numbers as `dropped_lines`.

    Lines are split on line feeds. With `keep_first`, a template is kept in the document with the lowest `doc_id`
    that contains it (nulls last), so a widely copied article is not lost entirely. Identical texts count as one
    document and get identical results, which leaves exact duplicates to document deduplication. Blank lines are
    always kept, and lines without any word are compared literally.

    All input rows are preserved, including duplicates. A null text stays null, and a text that loses all its lines
    becomes empty. Runtime is linear in text length. An existing `dropped_lines` column is replaced.
    """
    lines_to_drop = materialise_result(
        lambda: _find_lines_to_drop(documents, tree, keep_first)
    )
    joined = skew_safe_join(
        pack_row(documents, text_key=text_key(F.col("text"))),
        lines_to_drop,
        "text_key",
        "left",
    )
    has_dropped_lines = F.col("dropped").isNotNull()
    joined = with_columns_no_pushdown(
        joined, {"lines": F.when(has_dropped_lines, F.split("row.text", "\n"))}
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return unpack_row(
        joined,
        text=F.when(has_dropped_lines, cleaned_text).otherwise(F.col("row.text")),
        dropped_lines=F.coalesce("dropped", F.array().cast("array<int>")),
    )


def _find_lines_to_drop(
    documents: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    lines = _assign_line_templates(
        documents, tree, lambda template: F.unhex(F.md5(template))
    )
    lines = lines.withColumnRenamed("template", "template_id")
    per_text = lines.groupBy("template_id", "document.text").agg(
        F.min("document").alias("first")
    )
    templates = per_text.groupBy("template_id").agg(
        F.min("first").alias("first"), F.count("*").alias("n_texts")
    )
    lines_to_drop = skew_safe_join(
        lines, stored(templates.filter(F.col("n_texts") > 1)), "template_id"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            F.col("document.text") != F.col("first.text")
        )
    by_text = lines_to_drop.groupBy(F.col("document.text").alias("text_key"))
    return by_text.agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))


def _assign_line_templates(
    documents: DataFrame,
    tree: TemplateTree,
    encode: Callable[[Column], Column] = lambda template: template,
) -> DataFrame:
    """Return (document, line_no, template) for lines matching a recurring template, and for all other long lines.

    An unmatched long line is its own template, with digits unmasked. `encode` is applied to each template before
    it is joined and returned.
    """
    matched = materialise_result(
        lambda: _match_recurring_templates(
            _lines_in_large_leaves(documents, tree), tree
        ).withColumn("template", encode(F.col("template")))
    )
    is_long = F.col("line").rlike(rf"^(?:\s*+\S++){{{tree.long_line_tokens}}}")
    literal = F.when(
        is_long, encode(F.trim(F.regexp_replace("line", r"\s{2,}|[\x09-\x0D]", " ")))
    ).alias("literal")
    lines = stored(_explode_lines(documents).select("document", "line_no", literal))
    lines = skew_safe_join(
        lines.withColumn("text_key", F.col("document.text")),
        matched,
        ["text_key", "line_no"],
        "left",
    )
    lines = lines.select(
        "document", "line_no", F.coalesce("template", "literal").alias("template")
    )
    return stored(lines.filter(F.isnotnull("template")))


def _explode_lines(documents: DataFrame) -> DataFrame:
    keyed = documents.select(document_key().alias("document"), "text")
    return keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _lines_in_large_leaves(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines whose leaf has at least `min_documents` rows, with their `text_key`."""
    lines = _assign_leaves(documents, tree).withColumn(
        "text_key", F.col("document.text")
    )
    large_leaves = (
        lines.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
    )
    return stored(
        skew_safe_join(lines, stored(large_leaves.select("leaf")), "leaf", "left_semi")
    )


def _assign_leaves(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (document, line_no, tokens, leaf) for every non-blank line, where `leaf` is its path in the tree."""
    lines = _explode_lines(documents)
    line = F.col("line")
    has_word = line.rlike(r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)")
    masked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD)
    tokens = F.regexp_extract_all(
        F.when(line.rlike("[0-9]") & has_word, masked).otherwise(line),
        F.lit(WORD_PATTERN),
        0,
    )
    lines = with_columns_no_pushdown(lines, {"tokens": tokens}).filter(
        F.size("tokens") > 0
    )
    leaf = F.concat_ws(
        " ", F.size("tokens").cast("string"), F.slice("tokens", 1, tree.leading_tokens)
    )
    return lines.select("document", "line_no", "tokens", leaf.alias("leaf"))


def _match_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (text_key, line_no, template) for templates found in at least `min_documents` distinct texts."""
    tokens = _find_candidate_tokens(lines, tree)
    matched = []
    while True:
        candidates = stored(_derive_templates(tokens, tree))
        recurring = stored(
            _filter_by_min_documents(candidates, ("leaf", "template"), tree)
        )
        matched.append(
            skew_safe_join(
                candidates, recurring.select("template"), "template", "left_semi"
            )
        )
        if recurring.isEmpty():
            return reduce(DataFrame.unionByName, matched).select(
                "text_key", "line_no", "template"
            )
        unmatched = skew_safe_join(
            candidates, recurring.select("template"), "template", "left_anti"
        )
        unmatched = stored(
            skew_safe_join(
                unmatched, recurring.select("leaf").distinct(), "leaf", "left_semi"
            )
        )
        tokens = unmatched.select(*_LINE_COLUMNS, F.inline("tokens")).drop("n_texts")


def _find_candidate_tokens(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per token that may be constant.

    The row count per hash is a cheap upper bound on the distinct text count, so it is a safe prefilter.
    """
    sized = lines.withColumn("n_tokens", F.size("tokens"))
    tokens = sized.select(
        *_LINE_COLUMNS, F.posexplode("tokens").alias("place", "token")
    ).withColumn("key", F.xxhash64(*_TOKEN_COLUMNS))
    frequent_keys = (
        tokens.groupBy("key").count().filter(F.col("count") >= tree.min_documents)
    )
    return stored(
        skew_safe_join(
            tokens, stored(frequent_keys.select("key")), "key", "left_semi"
        ).drop("key")
    )


def _filter_by_min_documents(
    df: DataFrame, keys: tuple[str, ...], tree: TemplateTree
) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count_distinct("text_key").alias("n_texts"))
    return counts.filter(F.col("n_texts") >= tree.min_documents)


def _derive_templates(tokens: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive a `template` for each line with enough frequent `tokens` to recur, deduplicated across identical texts.

    The leading tokens are the same throughout a leaf, so they do not count towards similarity.
    """
    counted = skew_safe_join(
        tokens,
        stored(_filter_by_min_documents(tokens, _TOKEN_COLUMNS, tree)),
        _TOKEN_COLUMNS,
    )
    lines = counted.groupBy(*_LINE_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("place", "token", "n_texts"))).alias(
            "tokens"
        )
    )
    n_tokens = F.col("n_tokens")
    min_constants = F.least(
        n_tokens,
        F.ceil((n_tokens - tree.leading_tokens) * tree.similarity)
        + tree.leading_tokens,
    )
    lines = lines.filter(F.size("tokens") >= min_constants)

    # A template's support (distinct texts) is bounded by the rarest of the line's `min_constants` most frequent tokens.
    counts = F.sort_array("tokens.n_texts", asc=False)
    leaf_size = F.array_max("tokens.n_texts")
    max_support = F.get(counts, min_constants.cast("int") - 1)
    base_count = F.when(
        max_support >= leaf_size * tree.constant_share, leaf_size
    ).otherwise(max_support)
    lines = with_columns_no_pushdown(lines, {"least": base_count * tree.constant_share})
    lines = with_columns_no_pushdown(
        lines,
        {
            "constants": F.filter(
                "tokens", lambda token: token.n_texts >= F.col("least")
            )
        },
    )
    return lines.select(
        *_LINE_COLUMNS,
        "tokens",
        _format_template(F.col("constants"), n_tokens).alias("template"),
    )


def _format_template(constants: Column, n_tokens: Column) -> Column:
    """Build a template string from (place, token) constants, with wildcards in all other positions."""

    def prepend_wildcards(constant: Column, index: Column) -> Column:
        gap = constant.place - F.coalesce(
            F.get(constants, index - 1).place + 1, F.lit(0)
        )
        return F.concat(F.repeat(F.lit(f"{WILDCARD} "), gap), constant.token)

    trailing_gap = n_tokens - 1 - F.try_element_at(constants, F.lit(-1)).place
    return F.concat(
        F.array_join(F.transform(constants, prepend_wildcards), " "),
        F.repeat(F.lit(f" {WILDCARD}"), trailing_gap),
    )
