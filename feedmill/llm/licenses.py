"""Detect each file's license from its own notice, falling back to the license file in its nearest ancestor directory.

Notices are extracted from the whole text, not just the header. They are deduplicated first, so a header shared by many
files is scored once, then matched to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors, using
a join on the term. Inheritance joins each distinct directory's ancestors to the directories that have a license file.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    sqrt,
    struct,
    try_element_at,
    when,
)

from feedmill.llm import texts
from feedmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from feedmill.operators import keyed
from feedmill.sources.scratch import Scratch, eager_checkpoint

UNRECOGNIZED = "NOASSERTION"

# Patterns for keyword stems that flag a line as legal text, and for license file names.
_KEYWORD_PATTERN = "licen[cs]|copyright|rights|permission|warrant|liab|damage|distribut|creative commons|cc[ -]by|cc0"
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)

_KEYWORD_RE = re.compile(_KEYWORD_PATTERN, re.IGNORECASE)
_SENTENCE_END_RE = re.compile(r"(?<=[.!?])\s+")
_MAX_GAP_LINES = 4
# About half the keyword matches in LGPL 3, which has the fewest among the long licenses.
_MIN_FULL_TEXT_KEYWORDS = 16


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    key: str = "doc_id",
    threshold: float = 0.6,
) -> DataFrame:
    """Return the ``key`` column and ``path, license, similarity, inherited_from`` for each row of ``key, path, text``.

    ``templates`` are (license, text) pairs. A file's own license is its best match with a cosine similarity of at
    least ``threshold``. Any license takes precedence over ``ALL_RIGHTS_RESERVED``, and ties are broken by name.
    Other files inherit from the license file given in ``inherited_from``, or get nulls if there is none. An unmatched
    license file, even an empty one, is ``UNRECOGNIZED``. That value is inherited too, as its terms may be stricter.

    Paths are split on slashes, skipping empty and ``.`` segments. Files with a null path are excluded from
    inheritance, and null or empty text has no notice. Duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    with Scratch(files.sparkSession) as scratch:
        parsed = scratch.keep(_described(files, key))
        notices = parsed.select("row", explode("notices").alias("text")).withColumn(
            "notice", md5("text")
        )
        matches = match_templates(
            notices.select("notice", "text").distinct(), templates
        )
        sort_key = struct(
            col("license") == ALL_RIGHTS_RESERVED,
            -col("similarity"),
            "license",
            "similarity",
        )
        best_matches = (
            keyed.lookup(
                notices.drop("text"),
                matches.filter(col("similarity") >= threshold),
                ["notice"],
                "inner",
            )
            .groupBy("row")
            .agg(F.min(sort_key).alias("own"))
            .select("row", "own.license", "own.similarity")
        )
        declared = coalesce("license", when(col("is_license_file"), UNRECOGNIZED))
        labeled = scratch.keep(
            parsed.drop("notices")
            .join(best_matches, "row", "left")
            .withColumn("license", declared)
        )
        return eager_checkpoint(
            keyed.lookup(
                labeled, _find_nearest_license_files(labeled), ["directory"]
            ).select(
                col("key").alias(key),
                "path",
                coalesce("license", "governing.license").alias("license"),
                expr(
                    "IF(license IS NULL, governing.similarity, similarity) AS similarity"
                ),
                expr("IF(license IS NULL, governing.path, NULL) AS inherited_from"),
            )
        )


def match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best ``notice, license, similarity`` for each ``notice, text`` row sharing a term with a template.

    Terms are weighted by 1 + ln(count) times their smoothed inverse document frequency (IDF) over the templates.
    Out-of-vocabulary terms get the maximum IDF, so unrelated text lowers the cosine similarity.
    """
    rows = [
        (template_id, name, text) for template_id, (name, text) in enumerate(templates)
    ]
    templates_df = notices.sparkSession.createDataFrame(
        rows, "template int, license string, text string"
    ).coalesce(1)
    template_terms = _term_frequencies(templates_df, "template", "license")
    max_idf = 1 + log(lit(1 + len(templates)))
    term_idf = template_terms.groupBy("term").agg(
        (max_idf - log1p(count("*"))).alias("rarity")
    )

    def compute_normalized_tfidf(
        terms: DataFrame, id_col: str, output_col: str
    ) -> DataFrame:
        weight = col("frequency") * coalesce("rarity", max_idf)
        l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
        weighted = terms.join(broadcast(term_idf), "term", "left").withColumn(
            output_col, weight / l2_norm
        )
        return weighted.drop("frequency", "rarity")

    return (
        compute_normalized_tfidf(
            _term_frequencies(notices.repartition("notice"), "notice"),
            "notice",
            "weight",
        )
        .join(
            broadcast(
                compute_normalized_tfidf(template_terms, "template", "template_weight")
            ),
            "term",
        )
        .groupBy("notice", "template", "license")
        .agg(expr("round(sum(weight * template_weight), 9) AS similarity"))
        .groupBy("notice")
        .agg(expr("min(struct(-similarity, license, similarity)) AS best"))
        .select("notice", "best.license", "best.similarity")
    )


def find_notices(text: str) -> list[str]:
    """Extract candidate license notices: each block of nearby lines with legal keywords, and each matching sentence.

    A long license splits into many blocks, so with enough keyword matches, their full span is also a candidate.
    """
    lines = text.splitlines()
    hit_indices = np.array(
        [i for i, line in enumerate(lines) if _KEYWORD_RE.search(line)], np.int64
    )
    runs = np.split(
        hit_indices, np.flatnonzero(np.diff(hit_indices) > _MAX_GAP_LINES) + 1
    )
    if (
        sum(len(_KEYWORD_RE.findall(lines[i])) for i in hit_indices)
        >= _MIN_FULL_TEXT_KEYWORDS
    ):
        runs.append(hit_indices)
    blocks = ("\n".join(lines[run[0] : run[-1] + 1]) for run in runs if len(run))
    sentences = (
        part
        for i in hit_indices
        for part in _SENTENCE_END_RE.split(lines[i])
        if _KEYWORD_RE.search(part)
    )
    return sorted({*blocks, *sentences})


def _find_notices_batch(batch: pa.Array) -> pa.Array:
    has_keyword = pc.match_substring_regex(
        batch, _KEYWORD_PATTERN, ignore_case=True
    ).to_pylist()
    notices = [
        find_notices(batch[i].as_py()) if matched else []
        for i, matched in enumerate(has_keyword)
    ]
    return pa.array(notices, pa.list_(pa.string()))


def _described(files: DataFrame, key: str) -> DataFrame:
    """Extract each file's ``directory`` and ``notices``. A license file's full text also counts as a notice."""
    notices_col = texts.apply_text_udf(_find_notices_batch, "array<string>").alias(
        "notices"
    )
    return (
        files.select(
            col(key).alias("key"),
            "path",
            texts.sanitize_text("text").alias("text"),
            notices_col,
        )
        .withColumn(
            "segments",
            expr("filter(split(path, '/'), segment -> segment NOT IN ('', '.'))"),
        )
        .withColumn(
            "is_license_file",
            try_element_at("segments", lit(-1)).rlike(_LICENSE_FILE_PATTERN),
        )
        .selectExpr(
            "monotonically_increasing_id() AS row",
            "key",
            "path",
            "is_license_file",
            "slice(segments, 1, greatest(size(segments) - 1, 0)) AS directory",
            "IF(is_license_file, array_append(notices, text), notices) AS notices",
        )
    )


def _term_frequencies(df: DataFrame, *id_cols: str) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(r"\d++(?:\.\d++)*+|\p{L}++"), 0)
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, following) -> word || ' ' || following)"
    return (
        df.select(*id_cols, words.alias("words"))
        .selectExpr(*id_cols, f"explode_outer(words || {bigrams}) AS term")
        .filter("term IS NOT NULL")
        .groupBy(*id_cols, expr("replace(term, 'licenc', 'licens') AS term"))
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the nearest license file at or above each ``directory``, breaking ties by best match.

    The LGPL in ``COPYING.LESSER`` takes precedence because it amends the GPL shipped alongside it.
    """
    is_lgpl_file = "license LIKE 'LGPL-%' AND path ILIKE '%.lesser'"
    best_match = f"min(struct(NOT ({is_lgpl_file}), -coalesce(similarity, 0), path, license, similarity)) AS governing"
    licensed_dirs = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(expr(best_match))
    )
    prefixes = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = files.select("directory").filter("directory IS NOT NULL").distinct()
    ancestors = keyed.force_sort_merge_join(
        directories.selectExpr("directory", f"explode({prefixes}) AS ancestor")
    )
    return (
        keyed.lookup(ancestors, licensed_dirs, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(expr("max_by(governing, size(ancestor)) AS governing"))
    )
