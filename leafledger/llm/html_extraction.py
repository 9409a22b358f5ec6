"""Extract the main text of web pages by removing boilerplate shared within each host.

1. Exact and near-duplicate pages are clustered, and only one representative per cluster is counted.
2. The full token streams (tags and words) of a host's representative pages are concatenated, and a
   suffix array with its LCP array finds the maximal repeats across distinct pages. Large hosts are
   hash-partitioned into slices, and the per-slice counts are summed.
3. Passages shared by enough pages form the host's template. Blocks covered by the template are
   dropped from each page and unique blocks are kept, following the rules in ``html_selection``.

Pages are compressed and shuffled once; steps 2 and 3 both read the same shuffle output.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.llm.batches import (
    Batches,
    group_values_by_row,
    map_wide_rows,
    positions_in_runs,
    split_batches,
    serialize_compressed,
    slice_by_text_bytes,
    deserialize_compressed,
)
from leafledger.llm.hashing import hash_ngrams, hash_words
from leafledger.llm.html_blocks import Block, parse_blocks
from leafledger.llm.html_selection import (
    REPEATED,
    SITE_WIDE,
    UNIQUE,
    select_main_blocks,
)
from leafledger.llm.page_families import select_canonical_pages, compute_page_signatures
from leafledger.llm.suffix_array import find_maximal_repeats
from leafledger.llm.texts import text_or_empty
from leafledger.operators.joins import broadcast_if_small, join_totals
from leafledger.operators.lineage import materialize

# Target number of representative pages per slice; fewer if the text would exceed the byte limit.
_SLICE_PAGES = 2000
_SLICE_BYTES = 24 << 20
# Per-page overhead in addition to its text.
_ROW_BYTES = 256
# Tolerated probability that a slice fails to count a page containing a template passage.
_EPSILON = 1e-6

_BUNDLE_BYTES = 4 << 20
_COMPRESSION_LEVEL = 3
_PAGES_PER_BATCH = 64

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# Minimum fraction of a block's words that the template must cover.
_MIN_COVERAGE = 0.7

_TEXTS_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    | dict.fromkeys(("n_chars", "repeated_blocks", "marked_blocks"), pa.int64())
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Template detection thresholds. Near-duplicate pages count once, and shares are percentages.

    A passage of ``min_tokens`` tags and words is part of the template if it appears on at least two
    pages and ``min_share`` percent of a site. Within a page's unique text, it is treated as a
    quotation unless it is a site-wide notice, meaning it appears on at least ``notice_pages`` pages
    and ``notice_share`` percent of the site.
    """

    min_tokens: int = 8
    min_share: int = 1
    notice_pages: int = 5
    notice_share: int = 60


def extract_host(url: str = "url") -> Column:
    """Return the lowercased host of a URL, or an empty string if it has none."""
    return lower(regexp_extract(text_or_empty(url), _HOST_PATTERN, 1))


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    site: Column | None = None,
) -> DataFrame:
    """Return ``page_id``, ``url``, the ``text`` extracted from ``html``, and ``n_chars`` per row.

    The text is the article's blocks in page order, with HTML entities decoded and whitespace
    collapsed. Of the dropped blocks, ``repeated_blocks`` counts those covered by the template, and
    ``marked_blocks`` counts the unique ones dropped based on markup alone. Pages are compared
    within their host, or grouped by the ``site`` expression if given, such as host and language.

    Pages are never truncated. The input is scanned twice, so it must be deterministic. Null HTML,
    or HTML without main content, yields an empty string. Duplicate pages each keep their text and
    get their own row. Pages whose URL is null or has no host are grouped under the empty host.
    Thresholds are inclusive. IDs may be null or duplicated, other columns are ignored, and empty
    input yields an empty result.
    """
    if config.min_tokens < 2:
        raise ValueError("A repeat takes at least two tokens")
    pages = pages.select(
        xxhash64(extract_host() if site is None else site).alias("site"),
        xxhash64("page_id", "url", "html").alias("page"),
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html"),
    )
    representatives, site_stats = _select_representative_pages(pages)
    large_sites = broadcast_if_small(
        site_stats.where("slices > 1").select("site", "slices")
    )
    sliced_pages = pages.join(large_sites, "site", "left").withColumn(
        "slice", _slice_id()
    )
    bundles = map_wide_rows(
        sliced_pages, _compress_pages, "site long, slice long, pages binary"
    )

    def cogroup_by_slice(df: DataFrame):
        return bundles.groupBy("site", "slice").cogroup(df.groupBy("site", "slice"))

    repeats = cogroup_by_slice(
        join_totals(representatives, site_stats, "site").withColumn(
            "slice", _slice_id()
        )
    )
    repeats = repeats.applyInArrow(
        lambda slice_bundles, slice_pages: _find_repeats(
            slice_bundles, slice_pages, config
        ),
        "site long, site_pages long, slices long, substrings array<long>, pages long",
    )
    return cogroup_by_slice(_build_site_templates(repeats, config)).applyInArrow(
        lambda slice_bundles, template: _extract_slice_texts(
            slice_bundles, template, config.min_tokens
        ),
        from_arrow_schema(_TEXTS_SCHEMA),
    )


def _select_representative_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one page per near-duplicate cluster, and per-site counts of those pages and slices."""
    schema = "site long, page long, bytes long, signature binary"
    sketches = materialize(
        map_wide_rows(pages.select("site", "page", "html"), _sketch_pages, schema)
    )
    representatives = materialize(select_canonical_pages(sketches))
    sizes = sketches.groupBy("site").agg(F.sum("bytes").alias("bytes"))
    counts = representatives.groupBy("site").agg(count("*").alias("site_pages"))
    by_pages = col("site_pages") / _SLICE_PAGES
    by_bytes = col("bytes") / _SLICE_BYTES
    num_slices = greatest(lit(1), floor(by_pages), ceil(by_bytes)).alias("slices")
    return representatives, materialize(
        counts.join(sizes, "site").select("site", "site_pages", num_slices)
    )


def _slice_id() -> Column:
    # Rehash the page key: a representative has its cluster's lowest key, so raw keys are biased.
    return pmod(xxhash64("page"), coalesce("slices", lit(1)))


def _build_site_templates(repeats: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return each site's template substrings and ``sharing`` levels, replicated to every slice.

    A template has at most 100 / ``min_share`` times as many tokens as an average page.
    """

    def meets_support(pages: int, min_percent: int) -> Column:
        return (col("pages") >= pages) & (
            100 * col("pages") >= min_percent * col("site_pages")
        )

    is_site_wide = meets_support(config.notice_pages, config.notice_share)
    return (
        repeats.withColumn("substring", explode("substrings"))
        .groupBy("site", "site_pages", "slices", "substring")
        .agg(F.sum("pages").alias("pages"))
        .where(meets_support(2, config.min_share))
        .withColumn("sharing", when(is_site_wide, SITE_WIDE).otherwise(REPEATED))
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .select("site", "slice", "substring", "sharing")
    )


def _read(htmls: pa.Array) -> list[list[Block]]:
    encoded, tag_cache = htmls.dictionary_encode(), {}
    distinct_pages = [
        parse_blocks(html, tag_cache) for html in encoded.dictionary.to_pylist()
    ]
    return [distinct_pages[i] for i in encoded.indices.to_pylist()]


def _sketch_pages(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        pages = _read(batch["html"])
        sizes = [
            sum(len(block.tags) + len(block.text) for block in blocks)
            for blocks in pages
        ]
        texts = pa.array(
            [_join_block_texts(blocks, select_main_blocks(blocks)) for blocks in pages],
            pa.string(),
        )
        keys = {name: batch[name] for name in ("site", "page")}
        yield pa.record_batch(
            keys
            | {
                "bytes": np.add(sizes, _ROW_BYTES),
                "signature": compute_page_signatures(texts),
            }
        )


def _compress_pages(batches: Batches) -> Batches:
    """Parse each batch's pages and compress them together by slice, as they share much content."""
    for batch in batches:
        for row_range in slice_by_text_bytes(batch["html"], size=_BUNDLE_BYTES):
            bundles = defaultdict(list)
            keys = batch[row_range].drop_columns("html").to_pylist()
            for row, blocks in zip(keys, _read(batch["html"][row_range])):
                page = row["page"], row["page_id"], row["url"], list(zip(*blocks))
                bundles[row["site"], row["slice"]].append(page)
            sites, slices = zip(*bundles)
            compressed = [
                serialize_compressed(pages, _COMPRESSION_LEVEL)
                for pages in bundles.values()
            ]
            yield pa.record_batch({"site": sites, "slice": slices, "pages": compressed})


def _decompress_pages(
    bundles: pa.Table,
) -> Iterator[tuple[int, int | None, str | None, list[Block]]]:
    for bundle in bundles["pages"]:
        for *keys, columns in deserialize_compressed(bundle.as_py()):
            yield *keys, list(map(Block._make, zip(*columns)))


def _find_repeats(
    bundles: pa.Table, representatives: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Return the maximal repeats among a slice's representative pages, with their n-gram hashes."""
    page_keys = set(representatives["page"].to_pylist())
    length = config.min_tokens
    pages = {
        page: blocks
        for page, *_, blocks in _decompress_pages(bundles)
        if page in page_keys
    }
    stream = _TokenStream(list(pages.values()))
    token_ids = stream.tokens.dictionary_encode().indices.to_numpy()
    min_support = _min_slice_support(
        len(pages), pc.max(representatives["site_pages"]).as_py(), config
    )
    repeats = find_maximal_repeats(token_ids, stream.page_bounds, length, min_support)

    repeat_ids = np.repeat(np.arange(len(repeats.pages)), repeats.end - repeats.start)
    positions = repeats.start[repeat_ids] + positions_in_runs(repeat_ids)
    ngram_starts = np.flatnonzero(positions + length <= repeats.end[repeat_ids])
    hashes = _hash_substrings(stream.tokens.take(positions), length)[ngram_starts]
    site_stats = representatives.select(["site", "site_pages", "slices"]).take(
        np.zeros_like(repeats.pages)
    )
    hash_lists = group_values_by_row(repeat_ids[ngram_starts], hashes, len(site_stats))
    return site_stats.append_column("substrings", hash_lists).append_column(
        "pages", pa.array(repeats.pages)
    )


def _min_slice_support(
    pages: int, site_pages: int | None, config: BoilerplateConfig
) -> int:
    """Return how many pages in a slice must contain a passage for it to count toward the site total.

    Pages are assigned to slices at random, so a template passage almost never occurs just once in
    a full slice, which can therefore omit its unique text. A slice of a few very long pages cannot.
    """
    if pages == site_pages:
        return max(2, math.ceil(config.min_share * pages / 100))
    expected = config.min_share * pages / 100
    return 2 if expected > 1 and expected * math.exp(1 - expected) < _EPSILON else 1


def _extract_slice_texts(
    bundles: pa.Table, substrings: pa.Table, length: int
) -> pa.Table:
    rows = []
    pages = _decompress_pages(bundles)
    template = _Template(substrings)
    while batch := list(islice(pages, _PAGES_PER_BATCH)):
        levels = iter(
            _TokenStream([blocks for *_, blocks in batch])
            .sharing(template, length)
            .tolist()
        )
        for _, page_id, url, blocks in batch:
            sharing = list(islice(levels, len(blocks)))
            main_indices = select_main_blocks(blocks, sharing)
            text = _join_block_texts(blocks, main_indices)
            num_dropped = len(blocks) - len(main_indices)
            num_marked = sharing.count(UNIQUE) - sum(
                sharing[i] == UNIQUE for i in main_indices
            )
            rows.append(
                (page_id, url, text, len(text), num_dropped - num_marked, num_marked)
            )
    return pa.Table.from_pylist(
        [dict(zip(_TEXTS_SCHEMA.names, row)) for row in rows], _TEXTS_SCHEMA
    )


def _join_block_texts(blocks: list[Block], indices: list[int]) -> str:
    return " ".join(blocks[i].text for i in indices)


def _hash_substrings(tokens: pa.Array, length: int) -> np.ndarray:
    return hash_ngrams(hash_words(tokens), length).view(np.int64)


class _Template:
    def __init__(self, substrings: pa.Table):
        self._keys = pd.Index(substrings["substring"].to_numpy())
        self._sharing = np.append(substrings["sharing"].to_numpy(), UNIQUE)

    def sharing(self, keys: np.ndarray) -> np.ndarray:
        return self._sharing[self._keys.get_indexer(keys)]


class _TokenStream:
    """The concatenated ``tokens`` (tags and words) of all blocks in a list of pages."""

    def __init__(self, pages: list[list[Block]]):
        parts = [
            part or None for blocks in pages for block in blocks for part in block[:2]
        ]
        token_lists = pc.split_pattern(pa.array(parts, pa.string()), " ")
        self.tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        self.page_bounds = offsets[2 * np.cumsum([0, *map(len, pages)])]
        self._text_starts = offsets[1::2]
        self._text_ends = offsets[2::2]

    def sharing(self, template: _Template, length: int) -> np.ndarray:
        """Return each block's highest sharing level whose n-grams meet the coverage threshold."""
        ngram_levels = template.sharing(_hash_substrings(self.tokens, length))
        levels = np.full(len(self._text_starts), UNIQUE)
        size = len(self.tokens) + 1
        for level in (REPEATED, SITE_WIDE):
            starts = np.flatnonzero(ngram_levels >= level)
            deltas = np.bincount(starts, None, size) - np.bincount(
                starts + length, None, size
            )
            prefix_sums = np.append(0, np.cumsum(np.cumsum(deltas) > 0))
            covered = prefix_sums[self._text_ends] - prefix_sums[self._text_starts]
            levels[covered >= _MIN_COVERAGE * (self._text_ends - self._text_starts)] = (
                level
            )
        return levels
