"""Detect each file's licence from its own notices, or inherit it from the nearest directory with a licence file.

Passages that mention licensing are compared with templates by cosine similarity of sparse TF-IDF vectors of unigrams
and bigrams, computed as a join on the term and a sum. Licences are inherited by joining each directory's ancestors to
the directories that contain a licence file. Everything runs as DataFrame operations. Only passages and chunks that
contain a keyword are shuffled, and the keywords are derived from the templates so that every match must contain one.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from featureworks.functions.columns import alias_columns
from featureworks.llm.expressions import let, split_lines, extract_matches
from featureworks.llm.license_templates import PROPRIETARY, TEMPLATES
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import Scratch, stored

# Matches names such as LICENSE, COPYING.LESSER and LICENSE-APACHE-2.0.txt, but not source files like license_utils.py.
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d[^/.]*){0,4})?(\.(txt|md|rst|lesser|lib)){0,2}\z"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+){0,64})"
_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;%-]*\n"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_FILE_KEY = ["path_hash", "text_hash"]
# Texts are searched for keywords in chunks of this many words, each padded with context words on both sides.
_CHUNK_WORDS = 256
# Length cap for the rarity estimate: longer keywords are assumed to be no rarer in other text.
_RARE_KEYWORD_LENGTH = 10
# Common English words. They are used as keywords only when a template has no better candidates.
_STOP_WORDS = set(
    """a above all an and any are as at be by can for from if in into is it its may not of on only or so that the this
    to under use was with without you your""".split()
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``path`` with its ``license``, ``similarity``, ``declared_in`` and ``licenses``.

    ``templates`` are (licence, text) pairs. The whole text is searched: each line, sentence and paragraph is a passage,
    as is the full text of a licence file (LICENSE, COPYING and the like). To find notices embedded in other text, each
    template is also compared with every sliding window of the same length.

    A licence matched by both a passage and a window ranks first and uses the passage's similarity. Next, the highest
    similarity wins, with ties broken by licence name; "all rights reserved" applies only if no other licence matches.
    ``licenses`` is sorted and also includes the licences of all other notices. SPDX tags override notices, even if
    they name a licence that has no template.

    A file without a match inherits from the nearest enclosing directory that contains a licence file, and
    ``declared_in`` is then that file. An unrecognised licence file yields a null licence rather than falling back to
    a higher directory. Null and empty texts can only inherit; rows without a path cannot. Duplicate rows each get a
    result, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    key_cols = [
        xxhash64("path").alias("path_hash"),
        xxhash64("text").alias("text_hash"),
    ]
    keyed = files.select(
        "doc_id", "path", "text", *key_cols, _extract_spdx_licenses().alias("tags")
    )
    with Scratch(files.sparkSession, release_shuffles=True) as scratch:
        weights = scratch.table(
            _compute_template_weights(files.sparkSession, templates)
        )
        postings = weights.select("term", inline("postings")).collect()
        keyword_pattern = _build_keyword_pattern(
            _select_keywords(postings, min_similarity)
        )
        context_size = max((posting.length for posting in postings), default=1) - 1
        parts = struct(
            _extract_passages(keyword_pattern).alias("passages"),
            _extract_keyword_chunks(keyword_pattern, context_size).alias("stretches"),
        )
        excerpts = scratch.table(
            keyed.withColumn(
                "parts", when(_normalize_text("text").rlike(keyword_pattern), parts)
            ).drop("text")
        )
        match_args = (
            excerpts.select(*_FILE_KEY, "parts.*"),
            weights,
            len(templates),
            min_similarity,
        )
        best_matches = scratch.table(
            _select_best_matches(
                _match_passages(*match_args, scratch),
                _match_notices(*match_args, context_size, scratch),
            )
        )
        detected = _apply_spdx_overrides(
            enrich(excerpts.drop("parts"), Lookup(best_matches, _FILE_KEY))
        ).drop(*_FILE_KEY)
        detected = stored(
            detected.withColumn("directory", regexp_extract("path", "(?s)^(.*/)", 1))
        )
    with_inherited = enrich(
        detected, Lookup(stored(_resolve_inherited_licenses(detected)), ["directory"])
    )
    declaration = when(col("license").isNotNull(), _declaration_struct()).otherwise(
        col("inherited")
    )
    return with_inherited.withColumn("declared", declaration).select(
        "doc_id", "path", "declared.*"
    )


def _select_keywords(postings: Sequence, min_similarity: float) -> list[str]:
    """Select unigrams and bigrams such that every match contains at least one.

    Cosine similarity is bounded by the norm of a template's unit vector restricted to the passage's terms. Keywords
    are added greedily, rare and high-weight ones first, until no template can reach ``min_similarity`` from its
    uncovered terms alone. Keywords made redundant by later ones are then pruned, most common first.
    """
    terms = [
        (posting.template, [posting.term, *posting.term.split()], posting.weight**2)
        for posting in sorted(postings)
    ]

    def find_uncovered_terms(
        candidate_terms: list[tuple], keywords: set[str]
    ) -> list[tuple]:
        """Return the terms without a keyword, for templates that could match on those terms alone."""
        remaining = [term for term in candidate_terms if keywords.isdisjoint(term[1])]
        totals = Counter()
        for template, _, squared_weight in remaining:
            totals[template] += squared_weight
        return [
            term
            for term in remaining
            if totals[term[0]] >= (min_similarity - 1e-6) ** 2
        ]

    keywords, uncovered_terms = set(), terms
    while uncovered_terms := find_uncovered_terms(uncovered_terms, keywords):
        gains = Counter()
        for _, candidates, squared_weight in uncovered_terms:
            for keyword in dict.fromkeys(candidates):
                gains[keyword] += squared_weight
        keywords.add(
            max(gains, key=lambda keyword: gains[keyword] * _estimate_rarity(keyword))
        )
    for keyword in sorted(sorted(keywords), key=_estimate_rarity):
        keywords = (
            keywords
            if find_uncovered_terms(terms, keywords - {keyword})
            else keywords - {keyword}
        )
    return sorted(keywords)


def _estimate_rarity(cue: str) -> float:
    content_words = [word for word in cue.split() if word not in _STOP_WORDS]
    return (
        2.0
        ** min(sum(map(len, content_words)) + 2 * cue.count(" "), _RARE_KEYWORD_LENGTH)
        if content_words
        else 1e-3
    )


def _build_keyword_pattern(keywords: Sequence[str]) -> str:
    """Build a regex that matches at the start of any keyword. Grouping by first letter keeps long lists fast."""
    patterns = sorted(keyword.replace(" ", r"[^\p{L}\p{N}]++") for keyword in keywords)
    branches = [
        f"{prefix}(?:{'|'.join(pattern[1:] for pattern in group)})"
        for prefix, group in groupby(patterns, lambda pattern: pattern[0])
    ]
    return rf"(?<![\p{{L}}\p{{N}}])(?=(?:{'|'.join(branches) or '(?!)'})(?![\p{{L}}\p{{N}}]))"


def _extract_passages(keyword_pattern: str) -> Column:
    def has_keyword(text: Column) -> Column:
        return _normalize_text(text).rlike(keyword_pattern)

    def with_sentences(part: Column) -> Column:
        return array_prepend(
            F.filter(split(part, _SENTENCE_END_PATTERN), has_keyword), part
        )

    text = col("text")
    full_text = when(col("path").rlike(_LICENSE_FILE_PATTERN), array(text)).otherwise(
        array()
    )
    parts = F.filter(
        array_distinct(
            concat(split_lines(text), split(text, _BLANK_LINE_PATTERN), full_text)
        ),
        has_keyword,
    )
    return array_distinct(flatten(transform(parts, with_sentences)))


def _extract_keyword_chunks(keyword_pattern: str, context_size: int) -> Column:
    """Extract chunks that contain a keyword: their ``words`` (keywords prefixed with ``!``) and offset ``own_from``.

    Chunking the words once keeps the cost linear in the text length, regardless of the number of keywords.
    """

    def build_chunk(words: Column, chunk_start: Column) -> Column:
        last_index = least(chunk_start + (_CHUNK_WORDS + context_size), size(words)) - 1
        # A slice would copy the whole array each time.
        chunk_words = transform(
            sequence(greatest(chunk_start - context_size, lit(0)), last_index),
            lambda i: words[i],
        )
        return struct(
            array_join(chunk_words, " ").alias("words"), chunk_start.alias("own_from")
        )

    def build_keyword_chunks(words: Column) -> Column:
        starts = transform(
            words, lambda word, i: when(word.startswith("!"), i - i % _CHUNK_WORDS)
        )
        return transform(
            array_distinct(array_compact(starts)),
            lambda chunk_start: build_chunk(words, chunk_start),
        )

    return let(
        split(
            regexp_replace(array_join(_tokenize("text"), " "), keyword_pattern, "!"),
            " ",
        ),
        build_keyword_chunks,
    )


def _extract_spdx_licenses() -> Column:
    """Extract licence ids from SPDX tags in order of appearance, dropping exceptions and version-range suffixes."""
    expressions = array_join(regexp_extract_all("text", lit(_SPDX_TAG_PATTERN), 1), " ")
    license_ids = regexp_replace(
        expressions,
        r"\bWITH[ \t(]+\S+|(?<![\w-])(AND|OR)(?![\w-])|-only\b|-or-later\b",
        " ",
    )
    return when(
        col("text").contains("SPDX-"),
        array_distinct(extract_matches(license_ids, r"\w(?:[\w.-]*\w)?")),
    )


def _apply_spdx_overrides(files: DataFrame) -> DataFrame:
    is_tagged = size("tags") > 0
    needs_override = is_tagged & ~coalesce(
        array_contains("tags", col("license")), lit(False)
    )
    overrides = {
        "license": when(needs_override, col("tags")[0]).otherwise(col("license")),
        "similarity": when(needs_override, 1.0).otherwise(col("similarity")),
        "licenses": sort_array(when(is_tagged, col("tags")).otherwise(col("licenses"))),
    }
    return files.withColumns(overrides).drop("tags")


def _normalize_text(text: Column | str) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _tokenize(text_col: str) -> Column:
    return extract_matches(_normalize_text(text_col), r"[\p{L}\p{N}]+")


def _compute_term_frequencies(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per text and ``term`` with its sublinear frequency ``tf``. Counting by sorting avoids a shuffle."""

    def with_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        end_markers = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
        )
        return let(
            array_compact(end_markers),
            lambda run_ends: transform(
                run_ends, lambda run_end, n: build_tf_struct(terms, run_ends, n)
            ),
        )

    def build_tf_struct(terms: Column, run_ends: Column, run_index: Column) -> Column:
        count = run_ends[run_index] - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            terms[run_ends[run_index]].alias("term"), (1 + log(count)).alias("tf")
        )

    return df.select(
        *df.drop(text_col).columns,
        inline(let(let(_tokenize(text_col), with_bigrams), count_terms)),
    )


def _smoothed_idf(doc_freq: Column, num_templates: int) -> Column:
    """Return the smoothed inverse document frequency of a term that occurs in ``doc_freq`` templates."""
    return 1 + log((1 + num_templates) / (1 + doc_freq))


def _compute_template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index: each ``term`` with its ``idf`` and ``postings``, one per template that contains it.

    A posting holds the term's weight in the template's unit vector, the template's ``length`` in words and the
    ``magnitude`` of its vector before normalisation.
    """
    licenses, template_texts = (
        [template[i] for template in templates] for i in range(2)
    )
    template_array = arrays_zip(
        *[lit(values).cast("array<string>") for values in (licenses, template_texts)]
    )
    rows = (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array))
        .select("pos", "col.*")
    )
    rows = rows.toDF("template", "license", "wording").withColumn(
        "length", size(_tokenize("wording"))
    )
    terms = _compute_term_frequencies(rows, "wording")
    terms = terms.withColumn(
        "idf",
        _smoothed_idf(F.count("*").over(Window.partitionBy("term")), len(templates)),
    )
    weight = col("tf") * col("idf")
    terms = terms.withColumn(
        "magnitude", sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    )
    posting = struct(
        "template",
        "license",
        "length",
        "magnitude",
        (weight / col("magnitude")).alias("weight"),
    )
    return terms.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))


def _digest(*columns: str) -> Column:
    return unhex(sha2(concat_ws(" ", *columns), 256))


def _find_similar_templates(
    passages: DataFrame, weights: DataFrame, num_templates: int, min_similarity: float
) -> DataFrame:
    """Find the templates that match each ``passage``, keyed by ``digest``. Duplicate passages are scored once.

    ``explained`` is the reduction in the passage vector's squared norm after subtracting the template vector: the
    weight of the template text that is present, minus the weight of the text that is missing.
    """
    terms = _compute_term_frequencies(
        passages.select("digest", "passage").distinct(), "passage"
    )
    # Safe to broadcast: the weights come from the caller's template list, which does not grow with the files.
    terms = terms.join(broadcast(weights), "term", "left")
    terms = terms.withColumn(
        "own", col("tf") * coalesce("idf", _smoothed_idf(lit(0), num_templates))
    )
    known_term = when(col("idf").isNotNull(), struct("term", "own"))
    vectors = terms.groupBy("digest").agg(
        sqrt(F.sum(col("own") ** 2)).alias("norm"),
        sqrt(F.sum(known_term["own"] ** 2)).alias("known_norm"),
        collect_list(known_term).alias("known"),
    )
    # Prune early: cosine similarity is bounded by the fraction of the norm that lies in the template vocabulary.
    candidates = vectors.where(
        F.round(col("known_norm") / col("norm"), 6) >= min_similarity
    )
    products = candidates.select("digest", "norm", inline("known")).join(
        broadcast(weights), "term"
    )
    products = products.select("digest", "norm", "own", inline("postings"))
    cosine = F.round(F.sum(col("own") * col("weight") / col("norm")), 6)
    magnitude = F.max("magnitude")
    explained = F.round(
        magnitude * (2 * F.sum(col("own") * col("weight")) - magnitude), 6
    )
    pairs = products.groupBy("digest", "template", "license", "length")
    scored = pairs.agg(cosine.alias("similarity"), explained.alias("explained"))
    return scored.where(col("similarity") >= min_similarity)


def _match_passages(
    files: DataFrame,
    weights: DataFrame,
    num_templates: int,
    min_similarity: float,
    scratch: Scratch,
) -> DataFrame:
    """Return each ``license`` matched by a file's passages, with its ``similarity``."""
    passages = files.select(
        *_FILE_KEY, explode("passages").alias("passage")
    ).withColumn("digest", _digest("passage"))
    scored = _max_scores_by_license(
        _find_similar_templates(passages, weights, num_templates, min_similarity),
        ["digest"],
        "similarity",
    )
    matches_by_digest = scored.groupBy("digest").agg(
        collect_list(struct("license", "similarity")).alias("matched")
    )
    matches = enrich(
        passages.drop("passage"),
        Lookup(scratch.table(matches_by_digest), ["digest"]),
        how="inner",
    )
    return matches.select(*_FILE_KEY, inline("matched"))


def _match_notices(
    files: DataFrame,
    weights: DataFrame,
    num_templates: int,
    min_similarity: float,
    context_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``license`` and ``similarity`` of each notice found by sliding-window matching.

    Among overlapping matches, the highest ``explained`` score wins. The most similar match may cover only part of
    the notice: for example, the two-clause BSD conditions are a subset of the three-clause ones.
    """
    occurrences = scratch.table(_find_keyword_occurrences(files, context_size))
    windows = scratch.table(
        _build_candidate_windows(
            occurrences.select("place", "nearby", "cue_at").distinct(),
            weights,
            min_similarity,
        )
    )
    windows = windows.withColumn("digest", _digest("passage"))
    scored = _find_similar_templates(windows, weights, num_templates, min_similarity)
    best_by_window = Lookup(
        scratch.table(
            _select_max_explained(scored.drop("template"), ["digest", "length"])
        ),
        ["digest", "length"],
    )
    best_by_context = _select_max_explained(
        enrich(windows.drop("passage"), best_by_window, how="inner").drop("digest"),
        ["place"],
    )
    matches = enrich(
        occurrences.select(*_FILE_KEY, "at", "place"),
        Lookup(scratch.table(best_by_context), ["place"]),
        how="inner",
    )

    start = col("at") + col("offset")
    span_cols = {
        "start": start,
        "end": start + col("length"),
        "rank": struct(_match_sort_key("explained"), start),
    }
    matches = matches.select(
        *_FILE_KEY, "license", "similarity", *alias_columns(span_cols)
    ).distinct()
    overlap_window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy("start")
        .rangeBetween(-context_size, context_size)
    )

    def overlaps_and_outranks(other: Column) -> Column:
        return (
            (other["start"] < col("end"))
            & (col("start") < other["end"])
            & (other["rank"] < col("rank"))
        )

    with_neighbors = matches.withColumn(
        "rivals", collect_list(struct(*span_cols)).over(overlap_window)
    )
    return with_neighbors.where(~exists("rivals", overlaps_and_outranks)).select(
        *_FILE_KEY, "license", "similarity"
    )


def _find_keyword_occurrences(files: DataFrame, context_size: int) -> DataFrame:
    """Return one row per keyword occurrence.

    Each has its word position ``at`` in the text, its context ``nearby``, its index ``cue_at`` within that context,
    and ``place``, a digest of the index and context.
    """
    chunks = files.select(*_FILE_KEY, inline("stretches"))
    index = col("index")
    left_padding = least("own_from", lit(context_size))
    keyword_indices = transform(
        split("words", " "), lambda word, i: when(word.startswith("!"), i)
    )
    keywords = chunks.withColumn("index", explode(array_compact(keyword_indices)))
    num_preceding = least(index, lit(context_size))
    words = split(replace("words", lit("!")), " ")
    occurrence_cols = {
        "at": col("own_from") + index - left_padding,
        "nearby": array_join(
            F.slice(words, index - num_preceding + 1, num_preceding + 1 + context_size),
            " ",
        ),
        "cue_at": num_preceding,
    }
    occurrences = keywords.where(
        (index - left_padding).between(0, _CHUNK_WORDS - 1)
    ).select(*_FILE_KEY, *alias_columns(occurrence_cols))
    return occurrences.withColumn("place", _digest("cue_at", "nearby"))


def _build_candidate_windows(
    contexts: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Generate every ``passage`` of ``length`` words that covers a context's keyword, for templates that could match.

    ``offset`` is the position of the passage's first word relative to the keyword.
    """
    shared_terms = _compute_term_frequencies(
        contexts.select("place", "nearby"), "nearby"
    ).join(broadcast(weights), "term")
    pairs = shared_terms.select("place", inline("postings")).groupBy(
        "place", "template", "length"
    )
    # A window's similarity is bounded by the norm of the template's unit vector restricted to the context's terms.
    bounds = pairs.agg(F.round(sqrt(F.sum(col("weight") ** 2)), 6).alias("bound"))
    lengths = (
        bounds.where(col("bound") >= min_similarity)
        .select("place", "length")
        .distinct()
    )
    candidates = contexts.join(lengths, "place").withColumn(
        "words", split("nearby", " ")
    )
    keyword_index = col("cue_at")
    length = col("length")
    min_start, max_start = (
        greatest(start, lit(0))
        for start in (
            keyword_index - length + 1,
            least(keyword_index, size("words") - length),
        )
    )
    start = col("start")
    window_cols = {
        "offset": start - keyword_index,
        "passage": array_join(F.slice("words", start + 1, length), " "),
    }
    return candidates.withColumn(
        "start", explode(sequence(min_start, max_start))
    ).select("place", "length", *alias_columns(window_cols))


def _select_best_matches(
    passage_matches: DataFrame, window_matches: DataFrame
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` for each file with a match, along with all its ``licenses``."""
    matches = passage_matches.withColumnRenamed("similarity", "of_passage").unionByName(
        window_matches.withColumnRenamed("similarity", "of_window"),
        allowMissingColumns=True,
    )
    matched_by_both = (
        col("of_passage").isNotNull() & col("of_window").isNotNull()
    ).cast("int")
    score_cols = {
        "similarity": coalesce("of_passage", "of_window"),
        "both_ways": matched_by_both,
    }
    by_license = _max_scores_by_license(
        matches, _FILE_KEY, "of_passage", "of_window"
    ).withColumns(score_cols)
    files = by_license.groupBy(*_FILE_KEY).agg(
        min_by(struct("license", "similarity"), _match_sort_key("both_ways")).alias(
            "best"
        ),
        collect_list(when(col("of_window").isNotNull(), col("license"))).alias(
            "noticed"
        ),
    )
    return files.select(
        *_FILE_KEY,
        "best.*",
        array_union("noticed", array("best.license")).alias("licenses"),
    )


def _max_scores_by_license(
    scored: DataFrame, keys: list[str], *score_cols: str
) -> DataFrame:
    return scored.groupBy(*keys, "license").agg(
        *[F.max(score).alias(score) for score in score_cols]
    )


def _match_sort_key(*score_cols: str) -> Column:
    license_name = col("license")
    return struct(
        license_name.isNull(),
        license_name == PROPRIETARY,
        *[-col(score) for score in (*score_cols, "similarity")],
        license_name,
    )


def _select_max_explained(scored: DataFrame, keys: list[str]) -> DataFrame:
    match = struct(*scored.drop(*keys).columns)
    best_match = min_by(match, struct(_match_sort_key("explained"), match))
    return scored.groupBy(*keys).agg(best_match.alias("best")).select(*keys, "best.*")


def _declaration_struct() -> Column:
    return struct("license", "similarity", col("path").alias("declared_in"), "licenses")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each ``directory`` with the declaration ``inherited`` from the nearest licence file in or above it."""
    best_declaration = min_by(
        _declaration_struct(), struct(_match_sort_key(), "path")
    ).alias("declared")
    directory = col("directory")
    declarations = (
        files.where(col("path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(directory.alias("ancestor"))
        .agg(best_declaration)
    )
    depths = explode(sequence(lit(0), regexp_count(directory, lit("/"))))
    ancestor_path = concat(
        call_function("substring_index", directory, lit("/"), col("depth")), lit("/")
    )
    ancestors = files.select(directory).distinct().withColumn("depth", depths)
    ancestors = ancestors.withColumn(
        "ancestor", when(col("depth") == 0, "").otherwise(ancestor_path)
    )
    ancestor_declarations = enrich(
        ancestors, Lookup(declarations, ["ancestor"]), how="inner"
    )
    return ancestor_declarations.groupBy("directory").agg(
        max_by("declared", "depth").alias("inherited")
    )
