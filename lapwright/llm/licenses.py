"""License detection by sparse TF-IDF cosine similarity and directory inheritance, using only DataFrame functions."""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwright.llm.license_templates import TEMPLATES
from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage, stage_lookup

UNRECOGNISED = "NOASSERTION"
_ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)(-[\w-]+(\.\d[\w-]*)*)?(\.(txt|md|rst|lesser))?$"
# A file header can contain an opening tag, block comments, docstrings and line comments.
_HEADER_BLOCK_PATTERNS = (
    r"<\?php",
    r"<\?xml.*?>",
    r"/\*.*?\*/",
    "<!--.*?-->",
    '""".*?"""',
    "'''.*?'''",
)
_HEADER_PATTERN = (
    rf"(?s)\A(?:\s++|{'|'.join(_HEADER_BLOCK_PATTERNS)}|(?:#|//|/?\*|--|;|%)[^\n]*+)*+"
)
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERATOR_PATTERN = r"(?i)\s(?:OR|AND|WITH)\s"
# A line without words ends a paragraph. A very long line may or may not be part of one, so both splits are scored.
_BLANK_LINE_PATTERN = r"\n[^\p{L}\d\n]*+\n"
_PARAGRAPH_BREAK_PATTERN = _BLANK_LINE_PATTERN + r"|(?<![^\n])[^\n]{160,}+"
# Word separators: whitespace, punctuation and comment markers.
_SEPARATOR_PATTERN = r"[^\p{L}\d]++"
_COPYRIGHT_END_PATTERN = rf"(?=(?<!\p{{L}})(all{_SEPARATOR_PATTERN}rights{_SEPARATOR_PATTERN}reserved|licen)|$)"
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?im)^[^\p{L}\n]*(copyright[^\p{L}\n]*(c\)|©|\d{4})|©).*?"
    + _COPYRIGHT_END_PATTERN
)
_TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)*+"
_BOUNDS_TYPE = "array<struct<keys: array<string>, terms: array<struct<term: string, share: double>>>>"
_ROUNDING_TOLERANCE = 1e-8
_NOTICE_BYTES_PER_TASK = 1 << 20


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect the license of each file (``path`` with forward slashes, ``text``).

    Candidate notices are the full text of a license file, the header comments of any other file, every paragraph and
    line, and each operand of an SPDX expression. They are compared with ``templates`` by the cosine similarity of
    unigram and bigram TF-IDF vectors. A file's own license is the best match that reaches ``threshold`` and shares
    more than one term. Ties are broken by license name, and any license outranks a bare "all rights reserved". A file
    without a match inherits from the license file of its nearest ancestor directory. An unrecognised license file
    propagates ``NOASSERTION``.

    Returns one row per input row, with ``text`` replaced by ``license``, ``similarity``, ``evidence`` (the path of
    the file that declares the license) and ``inherited``; all four are null if no license is found. Other columns are
    preserved unless they have one of those names. Null text is treated as empty. A file with a null path inherits
    nothing. Rows with duplicate paths are each classified by their own text, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    idf, template_vectors = _build_template_vectors(files.sparkSession, templates)
    files = files.drop("license", "similarity", "evidence", "inherited")
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    scanned = stage(
        files.select(
            F.struct("*").dropFields("text").alias("row"),
            F.regexp_replace("path", r"(?<![^/])[^/]*+\z", "").alias("directory"),
            is_license_file.alias("governs"),
            _extract_notices(
                F.col("text"),
                is_license_file,
                _build_cosine_prefilter(template_vectors, idf, threshold),
            ).alias("notices"),
        ).withColumn(
            "wording",
            F.when(F.size("notices") > 0, F.sha2(F.array_join("notices", "\0"), 256)),
        )
    )
    with_notices = scanned.filter("wording IS NOT NULL")
    matches = _find_best_matches(
        with_notices.select("wording", "notices"), idf, template_vectors, threshold
    )
    unrecognised_license = F.struct(
        F.lit(UNRECOGNISED).alias("license"), F.lit(None).alias("similarity")
    )
    own_license = F.coalesce(
        "match", F.when(F.col("governs"), unrecognised_license)
    ).withField("evidence", F.col("row.path"))
    classified = stage(
        salted_join(
            with_notices, stage_lookup(matches), ["wording"], ["row.path"], "left"
        )
        .unionByName(scanned.filter("wording IS NULL"), allowMissingColumns=True)
        .select("row", "directory", "governs", own_license.alias("own"))
    )

    effective_license = F.coalesce("own", "ruling").withField(
        "inherited", F.col("own").isNull()
    )
    resolved = salted_join(
        classified,
        stage_lookup(_resolve_directory_licenses(classified)),
        ["directory"],
        ["row.path"],
        "left",
    )
    return resolved.withColumn("found", effective_license).select("row.*", "found.*")


def _extract_notices(
    text: Column, is_license_file: Column, could_match: Callable[[Column], Column]
) -> Column:
    """Extract the distinct text segments that could reach the threshold, with copyright holders removed."""

    def split_spdx_operands(expression: Column) -> Column:
        return F.transform(
            F.split(expression, _SPDX_OPERATOR_PATTERN),
            lambda name: F.concat(F.lit(_SPDX_TAG), name),
        )

    header = F.when(is_license_file, text).otherwise(
        F.regexp_extract(text, _HEADER_PATTERN, 0)
    )
    splits = (
        F.split(text, delimiter)
        for delimiter in (_BLANK_LINE_PATTERN, _PARAGRAPH_BREAK_PATTERN, "\n")
    )
    tags = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(f"{_SPDX_TAG}(.*)"), 1),
            split_spdx_operands,
        )
    )
    segments = F.array_distinct(
        F.concat(F.array(header), F.split(header, _BLANK_LINE_PATTERN), *splits, tags)
    )
    notices = F.transform(
        F.filter(segments, could_match),
        lambda notice: F.regexp_replace(notice, _COPYRIGHT_HOLDER_PATTERN, ""),
    )
    return F.when(could_match(text), F.array_distinct(notices))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Return each term's ``idf`` and the L2-normalized TF-IDF vectors of the templates.

    Term weights come from the templates, so a file's result doesn't depend on the rest of the corpus. Both tables
    are derived from ``templates`` alone, which bounds their broadcast size.
    """
    names, texts = zip(
        *((name, text) for name, texts in templates.items() for text in texts)
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(F.lit([*texts])).alias("notice", "text")
    )
    license_name = F.lit([*names])[F.col("notice")].alias("license")
    term_counts = _count_terms(templates_df)
    idf_expr = F.log((len(templates) + 1) / F.count_distinct(license_name)).alias("idf")
    idf = stage_lookup(term_counts.groupBy("term").agg(idf_expr))
    vectors = _build_tfidf_vectors(term_counts, idf).select(license_name, "*")
    return idf, stage_lookup(
        vectors.toDF("license", "template", "term", "template_weight")
    )


def _build_cosine_prefilter(
    template_vectors: DataFrame, idf: DataFrame, threshold: float
) -> Callable[[Column], Column]:
    """Build a predicate for whether a text or any segment of it could match a template, with no false negatives.

    The squared cosine is at most the fraction of the template's squared weight on terms that also occur in the text.
    This upper bound is computed only for templates with a keyword in the text. Keywords are a template's rare, long
    words, with enough of them selected that the terms containing none cannot reach the threshold.
    """
    min_share = threshold**2 - _ROUNDING_TOLERANCE
    share = F.col("template_weight") ** 2
    words = template_vectors.withColumn("word", F.explode(F.split("term", " "))).join(
        idf.toDF("word", "idf"), "word"
    )
    most_selective_word = F.max(
        F.struct(F.col("idf") * F.length("word"), "word")
    ).alias("key")
    terms = words.groupBy("template", "term", "template_weight").agg(
        most_selective_word
    )
    flagged_terms = terms.withColumn(
        "is_key",
        F.sum(share).over(Window.partitionBy("template").orderBy("key")) >= min_share,
    )
    # A match needs more than one term, so cap each term's share just below the minimum.
    padded_term = F.format_string(" %s ", "term")
    capped_share = F.least(share, F.lit(min_share - _ROUNDING_TOLERANCE))
    bounds_df = flagged_terms.groupBy("template").agg(
        F.collect_set(F.when(F.col("is_key"), F.col("key.word"))).alias("keys"),
        F.collect_list(
            F.struct(padded_term.alias("term"), capped_share.alias("share"))
        ).alias("terms"),
    )
    template_bounds = [row.asDict(recursive=True) for row in bounds_df.collect()]
    bounds = F.from_json(F.lit(json.dumps(template_bounds)), _BOUNDS_TYPE)
    all_keywords = F.lit(
        sorted(
            {keyword for template in template_bounds for keyword in template["keys"]}
        )
    )

    def could_match_any(features: Column) -> Column:
        def add_share(acc: Column, term: Column) -> Column:
            return acc + F.when(
                features["words"].contains(term["term"]), term["share"]
            ).otherwise(0.0)

        def could_match_template(bound: Column) -> Column:
            has_keyword = F.arrays_overlap(bound["keys"], features["keys"])
            return has_keyword & (
                F.aggregate(bound["terms"], F.lit(0.0), add_share) >= min_share
            )

        return (F.size(features["keys"]) > 0) & F.exists(bounds, could_match_template)

    def extract_features(tokens: Column) -> Column:
        joined = F.concat_ws(" ", F.lit(""), tokens, F.lit(""))
        return F.struct(
            F.array_intersect(tokens, all_keywords).alias("keys"), joined.alias("words")
        )

    return lambda text: F.exists(
        F.transform(F.array(_tokenize(text)), extract_features), could_match_any
    )


def _find_best_matches(
    file_notices: DataFrame,
    idf: DataFrame,
    template_vectors: DataFrame,
    threshold: float,
) -> DataFrame:
    """Find the best ``match`` for each distinct ``wording`` hash. Notices shared by several files are scored once."""
    segments = file_notices.dropDuplicates(["wording"]).select(
        "wording", F.explode("notices").alias("text")
    )
    segments = stage(segments.withColumn("notice", F.xxhash64("text")))
    num_partitions = math.ceil(
        (segments.select(F.sum(F.octet_length("text"))).first()[0] or 1)
        / _NOTICE_BYTES_PER_TASK
    )
    notices = (
        segments.select("notice", "text")
        .distinct()
        .repartition(num_partitions, "notice")
    )
    similarities = (
        _build_tfidf_vectors(_count_terms(notices), idf)
        .join(F.broadcast(template_vectors), "term")
        .groupBy("notice", "license", "template")
        .agg(
            F.expr("round(sum(weight * template_weight), 9) AS similarity"),
            F.count("*").alias("terms"),
        )
        .filter((F.col("similarity") >= threshold) & (F.col("terms") > 1))
    )
    matched = salted_join(
        segments.drop("text"), stage_lookup(similarities), ["notice"], ["wording"]
    )
    sort_key = F.struct(
        F.col("license") == _ALL_RIGHTS_RESERVED, -F.col("similarity"), "license"
    )
    return matched.groupBy("wording").agg(
        F.min_by(F.struct("license", "similarity"), sort_key).alias("match")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit(_TERM_PATTERN),
        0,
    )


def _count_terms(notices: DataFrame) -> DataFrame:
    """Count the unigrams and bigrams in the ``text`` of each ``notice``."""
    tokenized = notices.select("notice", _tokenize(F.col("text")).alias("words"))
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    terms = tokenized.select(
        "notice", F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy("notice", "term").count()


def _build_tfidf_vectors(term_counts: DataFrame, idf: DataFrame) -> DataFrame:
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(1.0))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("notice")))
    return term_counts.join(F.broadcast(idf), "term", "left").select(
        "notice", "term", (weight / norm).alias("weight")
    )


def _resolve_directory_licenses(classified: DataFrame) -> DataFrame:
    """Resolve each directory's license from the best-matching license file of the nearest ancestor that has one."""
    sort_key = F.struct(
        -F.coalesce("own.similarity", F.lit(0.0)), "own.evidence", "own.license"
    )
    license_files = classified.filter("governs").withColumnRenamed(
        "directory", "ancestor"
    )
    ancestor_licenses = license_files.groupBy("ancestor").agg(
        F.min_by("own", sort_key).alias("ruling")
    )
    path_segments = F.regexp_extract_all("directory", F.lit("[^/]*+/"), 0)
    depths = F.sequence(F.lit(0), F.size(path_segments))
    ancestors = F.transform(
        depths, lambda depth: F.array_join(F.slice(path_segments, 1, depth), "")
    )
    directory_ancestors = (
        classified.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    candidates = salted_join(
        directory_ancestors,
        stage_lookup(ancestor_licenses),
        ["ancestor"],
        ["directory"],
    )
    return candidates.groupBy("directory").agg(
        F.max_by("ruling", F.length("ancestor")).alias("ruling")
    )
