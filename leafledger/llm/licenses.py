"""License text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams. A match at word p of
the document and word q of a template votes for the diagonal p - q. An exact copy of the template
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to
an adjacent one, so nearby diagonals are merged into a candidate. Votes alone confirm an exact
match. For a fuzzy match, the surrounding words are reread and verified against the template by
banded alignment. Texts are shuffled only if there are too many candidates to broadcast.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from leafledger.llm.alignment import prefix_edit_distances
from leafledger.llm.license_templates import ALL_TEMPLATES, BASE_PHRASES, Template
from leafledger.llm.texts import text_or_empty
from leafledger.operators.joins import broadcast_if_small, join_totals
from leafledger.operators.lineage import materialize

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# For edit distance, each template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x100
_UNKNOWN_WORD_SYMBOL = "?"

_MAX_BROADCAST_NGRAMS = 200_000

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_CANDIDATE_COLUMNS = [
    "template",
    "earliest",
    "start",
    "stop",
    "latest",
    "unvoted_before",
    "unvoted_after",
]

# The outermost vote can land on the wrong diagonal if the template repeats that phrase.
# Start aligning each end this many words further in, so that the other votes correct it.
_CONTEXT_WORDS = 32

# Keeps the search range finite when a template's min_similarity is 0.
_EPSILON = 1e-9


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = ALL_TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return one row per occurrence of a template in a document (``doc_id``, ``text``).

    The columns are ``doc_id``, ``text_hash``, ``template`` (its index), ``label``, ``first_word``
    and ``last_word`` (zero-based) and ``similarity``: 1 - word edit distance / longer length.
    A span is found by the n-grams of ``ngram_size`` words that it shares with the template, and
    scored on all its words. Up to ``max_drift`` consecutive words may be inserted or deleted.

    Texts are never truncated, and matching ignores ASCII case and punctuation. Null and empty
    texts have no spans. Duplicate rows count once, a null id is treated like any other id, and
    extra columns are ignored.
    """
    encoded = [_encode_template(template) for template in templates]
    votes = _match_ngrams(documents, encoded, ngram_size)
    diagonals = votes.groupBy(*_DOCUMENT_KEYS, "template", "diagonal").agg(
        collect_set(struct("position", "place")).alias("votes")
    )
    templates_df = _create_literal_df(
        documents.sparkSession,
        [
            (
                index,
                label,
                words,
                symbols,
                min(ngram_size, len(words)),
                float(min_similarity),
            )
            for index, ((label, _, min_similarity), (words, symbols)) in enumerate(
                zip(templates, encoded)
            )
        ],
        "template int, label string, wording array<string>, spelling string, width int, "
        "min_similarity double",
    )
    merged_votes = _merge_nearby_diagonals(
        diagonals.join(templates_df, "template"), max_drift
    )
    candidates = materialize(_build_candidate_spans(merged_votes))
    exact_matches = candidates.filter("is_exact").withColumn("similarity", lit(1.0))
    passages = _extract_passages(documents, candidates.filter("NOT is_exact"))
    fuzzy_matches = _deduplicate_spans(
        _verify_candidates(passages.join(templates_df, "template"))
    )
    return (
        exact_matches.select(fuzzy_matches.columns)
        .unionByName(fuzzy_matches)
        .join(templates_df, "template")
        .select(
            *_DOCUMENT_KEYS,
            "template",
            "label",
            col("start").cast("long").alias("first_word"),
            (col("stop") - 1).cast("long").alias("last_word"),
            "similarity",
        )
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = ALL_TEMPLATES,
    base_templates: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Aggregate ``find_license_spans`` results into one row per input row, including duplicates.

    ``n_base`` counts the matches of ``base_templates``, ``first_word`` and ``last_word`` are their
    minimum and maximum start (null if none), and ``base_labels`` are their labels. ``labels``
    covers all matched templates, and ``score`` is the highest similarity. Labels are distinct,
    sorted and comma-separated. A text without a match has no labels and scores 0; a null text has
    ``n_words`` 0. Empty input gives an empty result.
    """
    templates = list(dict.fromkeys([*base_templates, *templates]))
    is_base = col("template") < len(set(base_templates))
    join_key = struct(*_DOCUMENT_KEYS).alias("document")
    match_stats = (
        find_license_spans(documents, templates)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("first_word"))).alias("first_word"),
            F.max(when(is_base, col("first_word"))).alias("last_word"),
            _concat_distinct(when(is_base, col("label"))).alias("base_labels"),
            _concat_distinct(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
        .withColumn("document", join_key)
        .drop(*_DOCUMENT_KEYS)
    )
    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words")
    word_counts = _with_text_hash(documents).select(join_key, "doc_id", n_words)
    return (
        join_totals(word_counts, match_stats, "document", "left")
        .drop("document")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _with_text_hash(documents: DataFrame) -> DataFrame:
    """Add ``text_hash`` to separate the votes of different texts that share an id."""
    text = text_or_empty()
    return documents.select("doc_id", xxhash64(text).alias("text_hash"), text)


def _words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _encode_template(template: Template) -> tuple[list[str], str]:
    words = re.findall(_WORD_PATTERN, template.text.translate(_TO_LOWER))
    if not words:
        raise ValueError(f"The template for {template.label} has no words")
    symbols = {
        word: chr(_FIRST_SYMBOL + index)
        for index, word in enumerate(dict.fromkeys(words))
    }
    return words, "".join(symbols[word] for word in words)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from a literal, which unlike a parallelised list needs no Python worker."""
    row_type = DataType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    df = spark.tvf.inline(from_json(lit(rows_json), ArrayType(row_type)))
    return df.hint(
        "broadcast" if len(rows) <= _MAX_BROADCAST_NGRAMS else "shuffle_hash"
    )


def _match_ngrams(
    documents: DataFrame, encoded: list[tuple[list[str], str]], ngram_size: int
) -> DataFrame:
    """Return one row per n-gram match. A template shorter than ``ngram_size`` is one n-gram."""
    ngrams = []
    for index, (words, _) in enumerate(encoded):
        width = min(ngram_size, len(words))
        for offset in range(len(words) - width + 1):
            ngrams.append((index, offset, words[offset : offset + width]))
    ngrams_df = _create_literal_df(
        documents.sparkSession, ngrams, "template int, place int, gram array<string>"
    ).withColumn("hash", xxhash64(size("gram"), "gram"))

    position = col("position")
    hashes = [
        xxhash64(lit(width), *(get("words", position + i) for i in range(width)))
        for width in sorted({len(ngram) for _, _, ngram in ngrams})
    ]
    return (
        _with_text_hash(documents)
        .withColumn("words", _words())
        .withColumn("position", explode(sequence(lit(0), size("words"))))
        .withColumn("hash", explode(array(*hashes)))
        .join(ngrams_df, "hash")
        .filter(F.slice("words", position + 1, size("gram")) == col("gram"))
        .withColumn("diagonal", position - col("place"))
        .select(*_DOCUMENT_KEYS, "template", "diagonal", "position", "place")
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of diagonals whose gap is within the template's edit tolerance."""
    window = Window.partitionBy(*_DOCUMENT_KEYS, "template").orderBy("diagonal")
    max_gap = least(lit(max_drift), F.length("spelling") * (1 - col("min_similarity")))
    is_new_span = col("diagonal") - lag("diagonal").over(window) > max_gap
    return (
        diagonals.withColumn("span", count_if(is_new_span).over(window))
        .groupBy(
            *_DOCUMENT_KEYS, "template", "span", "width", "spelling", "min_similarity"
        )
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _build_candidate_spans(merged_votes: DataFrame) -> DataFrame:
    """Compute each candidate's matched range (``start``, ``stop``) and the search range around it.

    Template words outside the matched range may still match, and each match offsets a bounded
    number of insertions. A template that allows no edits only needs all its n-grams to match.
    """
    first_vote = array_min("votes")
    last_vote = array_max("votes")
    width = col("width")
    min_similarity = col("min_similarity")
    last_offset = F.length("spelling") - width

    def max_extension(words: Column) -> Column:
        return words + ceil(words / greatest(min_similarity, lit(_EPSILON)))

    return merged_votes.filter(
        (min_similarity < 1) | ((min_similarity == 1) & (size("votes") > last_offset))
    ).select(
        *_DOCUMENT_KEYS,
        "template",
        (min_similarity == 1).alias("is_exact"),
        greatest(
            first_vote["position"] - max_extension(first_vote["place"]), lit(0)
        ).alias("earliest"),
        first_vote["position"].alias("start"),
        (last_vote["position"] + width).alias("stop"),
        (
            last_vote["position"]
            + width
            + max_extension(last_offset - last_vote["place"])
        ).alias("latest"),
        first_vote["place"].alias("unvoted_before"),
        (last_offset - last_vote["place"]).alias("unvoted_after"),
    )


def _extract_passages(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Attach the ``words`` in each candidate's search range, tokenizing each text only once."""
    grouped = candidates.groupBy(_DOCUMENT_KEYS).agg(
        collect_list(struct(_CANDIDATE_COLUMNS)).alias("own")
    )
    candidates_by_doc = broadcast_if_small(
        grouped.select(
            *(col(name).alias(f"wanted_{name}") for name in _DOCUMENT_KEYS),
            *(f"own.{name}" for name in _CANDIDATE_COLUMNS),
        )
    )

    def with_words(candidate: Column) -> Column:
        length = least(candidate["latest"], size("words")) - candidate["earliest"]
        return candidate.withField(
            "words", F.slice("words", candidate["earliest"] + 1, length)
        )

    return (
        _with_text_hash(documents)
        .join(
            candidates_by_doc,
            [col(name).eqNullSafe(col(f"wanted_{name}")) for name in _DOCUMENT_KEYS],
        )
        .withColumn("words", _words())
        .select(
            *_DOCUMENT_KEYS,
            inline(transform(arrays_zip(*_CANDIDATE_COLUMNS), with_words)),
        )
    )


def _verify_candidates(passages: DataFrame) -> DataFrame:
    """Return the most similar span for each candidate, if it meets the similarity threshold.

    All good alignments pass through the voted diagonals, so the cost of extending the start is
    independent of the stop, and each end is aligned outwards once. The best combination is then
    rescored in full. Ties go to the shortest span. Passages with too few template words are skipped.
    """
    earliest = col("earliest")
    template_length = size("wording")
    min_similarity = col("min_similarity")
    match_start = col("start")
    match_stop = col("stop")
    latest = earliest + size("words")
    symbols = concat(lit(_UNKNOWN_WORD_SYMBOL), "spelling")

    def encode_word(word: Column) -> Column:
        return substr(symbols, array_position("wording", word) + 1, lit(1))

    def edit_distance(start: Column, stop: Column) -> Column:
        return levenshtein(
            substr("spelt", start - earliest + 1, stop - start), "spelling"
        )

    def score_span(start: Column, stop: Column, cost: Column) -> Column:
        max_length = greatest(stop - start, template_length)
        return struct(
            ((max_length - cost) / max_length).alias("similarity"),
            (start - stop).alias("brevity"),
            start.alias("start"),
            stop.alias("stop"),
        )

    def find_best_span(start_cost: Column, n_before: Column) -> Column:
        start = match_start - n_before
        cost = col("voted_edits") + start_cost
        spans = transform(
            "by_stop",
            lambda stop_cost, n_after: score_span(
                start, match_stop + n_after, cost + stop_cost
            ),
        )
        return array_max(spans)

    prefiltered = (
        passages.withColumn(
            "spelt", _evaluate_once(array_join(transform("words", encode_word), ""))
        )
        .filter(
            F.length(replace("spelt", lit(_UNKNOWN_WORD_SYMBOL))) / template_length
            >= min_similarity
        )
        .withColumn(
            "voted_edits", _evaluate_once(edit_distance(match_start, match_stop))
        )
    )
    forward_args = (
        col("words"),
        col("wording"),
        latest - match_stop,
        col("unvoted_after"),
    )
    backward_args = (
        reverse("words"),
        reverse("wording"),
        match_start - earliest,
        col("unvoted_before"),
    )
    best_bounds = col("best.start"), col("best.stop")
    return (
        prefiltered.transform(_with_end_costs, "by_stop", *forward_args)
        .transform(_with_end_costs, "by_start", *backward_args)
        .withColumn(
            "best", _evaluate_once(array_max(transform("by_start", find_best_span)))
        )
        .withColumn(
            "best",
            _evaluate_once(score_span(*best_bounds, edit_distance(*best_bounds))),
        )
        .filter(col("best.similarity") >= min_similarity)
        .select(*_DOCUMENT_KEYS, "template", "start", "stop", "best")
        .distinct()
    )


def _with_end_costs(
    passages: DataFrame,
    name: str,
    words: Column,
    wording: Column,
    spare: Column,
    unvoted: Column,
) -> DataFrame:
    """Add column ``name``: the edit distance deltas for extending a span by 0 to ``spare`` words.

    The passage's last ``spare`` words are aligned with the template's last ``unvoted`` words, with
    some preceding context included for both.
    """

    def take_suffix(items: Column, count: Column) -> Column:
        count = least(count + _CONTEXT_WORDS, size(items)).cast("int")
        return _evaluate_once(F.slice(items, -count, count))

    suffixes = passages.withColumn("end", take_suffix(words, spare)).withColumn(
        "due", take_suffix(wording, unvoted)
    )
    min_length = (size("end") - spare).cast("int")
    distances = prefix_edit_distances(
        col("end"), col("due"), min_length, _CONTEXT_WORDS // 2
    )
    return (
        suffixes.withColumn(
            name, _evaluate_once(when(spare > 0, distances).otherwise(lit([0])))
        )
        .withColumn(
            name, _evaluate_once(transform(name, lambda cost: cost - get(name, 0)))
        )
        .drop("end", "due")
    )


def _evaluate_once(expr: Column) -> Column:
    """Explode a single-element array so Spark does not re-evaluate ``expr`` at every reference."""
    return explode(array(expr))


def _deduplicate_spans(verified: DataFrame) -> DataFrame:
    """Remove duplicate spans caused by repeated phrases and long insertions.

    If one span contains the matched range of another, only the higher-scoring span is kept.
    """
    window = Window.partitionBy(*_DOCUMENT_KEYS, "template").orderBy("best.start")
    prev_max_stop = F.max("best.stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def contains(span: Column, other: Column) -> Column:
        return (span["best"]["start"] <= other["start"]) & (
            span["best"]["stop"] >= other["stop"]
        )

    def should_keep(span: Column) -> Column:
        return ~exists(
            "spans",
            lambda other: (other["best"] > span["best"])
            & (contains(other, span) | contains(span, other)),
        )

    return (
        verified.withColumn("is_apart", col("best.start") >= prev_max_stop)
        .withColumn("overlap", count_if("is_apart").over(window))
        .groupBy(*_DOCUMENT_KEYS, "template", "overlap")
        .agg(collect_list(struct("start", "stop", "best")).alias("spans"))
        .withColumn(
            "best", explode(array_distinct(F.filter("spans", should_keep)["best"]))
        )
        .select(
            *_DOCUMENT_KEYS, "template", "best.start", "best.stop", "best.similarity"
        )
    )


def _concat_distinct(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")
