"""Remove boilerplate lines that recur across documents, ignoring variable fields such as dates.

Lines are parsed with a fixed-depth tree, as in log template mining. Variable-looking tokens are
masked with the wildcard ``<*>``; the token count and the first few tokens then route each line to
a leaf. Within a leaf, a token's *support* is its frequency at its position. A line's
highest-support tokens form its constant part, and tokens with lower support become wildcards.
Unlike with an online parser, the templates do not depend on input order. An all-wildcard template
would match unrelated lines, so it falls back to the masked line or, if every token was masked, to
the unmasked line.

Only built-in functions are used. Identical lines are parsed once, and leaves are only counted,
never collected, so a line that appears in a third of the documents costs no more than any other.

Every input row is returned. Null and empty texts and blank lines are left unchanged, and long lines
are never truncated. Rows with the same id and text count as one document and get the same result;
ids may be null. Empty input produces empty results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.support.steps import (
    prepare_join_side,
    temporary_folder,
    store,
    row_struct,
)

WILDCARD = "<*>"

# A token containing a digit, an at sign or a slash: numbers, dates, addresses and paths.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ 0-9@/]*+[0-9@/][^ ]*+"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\x0b", "\x0c", "\r")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for template extraction and removal.

    The first ``depth`` tokens select the leaf. At least a ``similarity`` fraction of a line's
    tokens, and more than ``depth``, stay constant. A template is dropped if it appears in at least
    ``min_documents`` documents; ``keep_first`` retains it in the document with the smallest id, so
    that a heavily duplicated text is not lost entirely.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(f"no templates can be found with {self}")


@dataclass(frozen=True)
class LineRemovalResult:
    """The recurring templates, and the documents with matching lines removed.

    ``templates`` has ``template``, ``n_documents``, ``n_lines`` and ``first_doc_id``. ``cleaned``
    has ``row`` (all input columns, unchanged), the cleaned ``text``, ``n_lines`` and ``n_dropped``.
    """

    templates: DataFrame
    cleaned: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The input rows with the cleaned text."""
        row = col("row").withField("text", col("text"))
        return self.cleaned.select(row.alias("row")).select("row.*")


def drop_template_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> LineRemovalResult:
    """Find templates that recur across documents and remove the matching lines."""
    with temporary_folder(documents.sparkSession) as temp_dir:
        lines = store(_find_candidate_lines(documents, config, temp_dir), temp_dir)
        line_templates = prepare_join_side(
            _extract_templates(lines, config, temp_dir), temp_dir
        )
        template = coalesce("template", "bare_data", "line").alias("template")
        occurrences = store(
            lines.join(line_templates, "line_id").select(template, "doc", "line_no"),
            temp_dir,
        )
        recurring = prepare_join_side(
            occurrences.groupBy("template", "doc")
            .count()
            .groupBy("template")
            .agg(
                count("*").alias("n_documents"),
                F.sum("count").alias("n_lines"),
                F.min("doc").alias("first_doc"),
            )
            .filter(col("n_documents") >= config.min_documents)
        )
        lines_to_drop = occurrences.join(recurring, "template")
        if config.keep_first:
            lines_to_drop = lines_to_drop.filter("doc != first_doc")
        lines_to_drop = prepare_join_side(
            lines_to_drop.groupBy("doc").agg(collect_set("line_no").alias("dropped"))
        )

    first_doc_id = col("first_doc.doc_id").alias("first_doc_id")
    templates = recurring.select("template", "n_documents", "n_lines", first_doc_id)
    return LineRemovalResult(templates, _remove_lines(documents, lines_to_drop))


def _document_key() -> Column:
    """Build a join key from the id and text hash, as ids may repeat. The struct is null-safe."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("doc")


def _find_candidate_lines(
    documents: DataFrame, config: TemplateTreeConfig, temp_dir: str
) -> DataFrame:
    """Return lines whose leaf is large enough for a template to recur, with variables masked.

    ``bare_data`` is the unmasked line if it contains only variable tokens, and null otherwise.
    """
    raw, line = col("raw"), col("line")
    has_irregular_whitespace = reduce(
        or_, (raw.contains(whitespace) for whitespace in _IRREGULAR_WHITESPACE)
    )
    normalised = when(
        has_irregular_whitespace, regexp_replace(raw, r"[ \t-\r]+", " ")
    ).otherwise(raw)
    n_tokens = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    prefix = _mask_variables(substring_index(line, " ", config.depth))
    lines = (
        documents.select(_document_key(), "text")
        .select("doc", posexplode(split("text", "\n")).alias("line_no", "raw"))
        .select("doc", "line_no", trim(normalised).alias("line"))
        .withColumn("leaf", xxhash64(n_tokens, prefix))
    )
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= config.min_documents)
    )
    return (
        lines.join(
            prepare_join_side(frequent_leaves.select("leaf"), temp_dir), "leaf", "semi"
        )
        .withColumns({"line": _mask_variables(line), "bare_data": line})
        .withColumn("bare_data", when(~_has_constant_token(line), col("bare_data")))
        .withColumn("line_id", unhex(md5(line)))
    )


def _mask_variables(text: Column) -> Column:
    return regexp_replace(text, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _has_constant_token(text: Column) -> Column:
    return trim(replace(text, lit(WILDCARD))) != ""


def _extract_templates(
    lines: DataFrame, config: TemplateTreeConfig, temp_dir: str
) -> DataFrame:
    """Return ``line_id`` and ``template`` for each distinct line whose constant tokens could recur.

    The template is null if it would contain only wildcards.
    """
    distinct_lines = store(
        lines.filter("line != ''").groupBy("leaf", "line_id", "line").count(), temp_dir
    )
    tokens = distinct_lines.select(
        "leaf",
        "line_id",
        "count",
        posexplode(split("line", " ")).alias("position", "word"),
    ).withColumn("slot", xxhash64("leaf", "position", "word"))
    support_counts = tokens.groupBy("slot").agg(F.sum("count").alias("support"))
    frequent_tokens = support_counts.filter(col("support") >= config.min_documents)
    lines_with_support = (
        tokens.join(prepare_join_side(frequent_tokens, temp_dir), "slot", "left")
        .select(
            "line_id",
            struct("position", "word", zeroifnull("support").alias("support")),
        )
        .toDF("line_id", "word")
        .groupBy("line_id")
        .agg(sort_array(collect_list("word")).alias("words"))
    )

    n_tokens = size("words")
    n_constant = least(
        n_tokens, greatest(ceil(n_tokens * config.similarity), lit(config.depth + 1))
    )
    min_support = element_at(
        sort_array("words.support", asc=False), n_constant.cast("int")
    )

    def mask_rare_token(token: Column) -> Column:
        return when(token["support"] >= col("level"), token["word"]).otherwise(WILDCARD)

    # Exploding keeps the optimizer from recomputing the support threshold for every token.
    return (
        lines_with_support.withColumn("level", explode(array(min_support)))
        .filter(col("level") >= config.min_documents)
        .select(
            "line_id",
            array_join(transform("words", mask_rare_token), " ").alias("template"),
        )
        .withColumn(
            "template", when(_has_constant_token(col("template")), col("template"))
        )
    )


def _remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    lines = col("lines")
    is_changed = col("dropped").isNotNull()
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return (
        documents.select(_document_key(), row_struct())
        .join(lines_to_drop, "doc", "left")
        .withColumn("lines", split("row.text", "\n"))
        .select(
            "row",
            when(is_changed, cleaned_text).otherwise(col("row.text")).alias("text"),
            zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
            zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        )
    )
