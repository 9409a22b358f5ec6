"""Select one page per cluster of exact or near duplicates, so copies don't inflate repeat counts.

Only MinHash signatures are shuffled. Estimated similarity is sufficient here: clustering only
determines which pages are counted, and every page keeps its own text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    mode,
    posexplode,
    sequence,
    size,
    substr,
    substring,
    xxhash64,
)

from leafledger.llm.minhash import build_shingle_sets, compute_signatures
from leafledger.operators.graphs import connected_components
from leafledger.operators.joins import broadcast_if_small
from leafledger.operators.lineage import materialize

_SHINGLE_WORDS = 5
_SIMILARITY_THRESHOLD = 0.8
_BANDS = 16
_BAND_BYTES = 8


def compute_page_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature, truncated to one byte per bin."""
    signatures = compute_signatures(
        build_shingle_sets(texts, _SHINGLE_WORDS), _BANDS * _BAND_BYTES
    )
    return pa.array(map(bytes, signatures.astype(np.uint8)), pa.binary())


def select_canonical_pages(pages: DataFrame) -> DataFrame:
    """Cluster pages by ``signature`` and return each cluster's ``site`` and lowest ``page``.

    Each page is compared with its most frequent hub across its site's LSH buckets. A bucket's hub
    is its lowest page id, so a cluster of any size needs only one comparison per member.
    """
    pages = materialize(
        pages.groupBy("site", "signature").agg(F.min("page").alias("page"))
    )
    band_starts = range(1, _BANDS * _BAND_BYTES, _BAND_BYTES)
    bands = array(
        *(substring("signature", start, _BAND_BYTES) for start in band_starts)
    )
    members = pages.select(
        "site", "page", posexplode(bands).alias("band", "bins")
    ).select("page", xxhash64("site", "band", "bins").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("page").alias("hub"), count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    edges = (
        members.join(broadcast_if_small(hubs), "bucket")
        .filter("page != hub")
        .groupBy("page")
        .agg(mode("hub", deterministic=True).alias("hub"))
        .join(pages, "page")
        .join(pages.select("page", "signature").toDF("hub", "hub_signature"), "hub")
        .filter(
            _signature_similarity("signature", "hub_signature") >= _SIMILARITY_THRESHOLD
        )
    )
    components = connected_components(edges.select("hub", "page").toDF("a", "b"))
    duplicates = components.filter("node != component").select(
        col("node").alias("page")
    )
    return pages.select("site", "page").join(duplicates, "page", "left_anti")


def _signature_similarity(left_col: str, right_col: str) -> Column:
    positions = sequence(lit(1), length(left_col))
    width = lit(1)
    matches = F.filter(
        positions,
        lambda pos: substr(left_col, pos, width) == substr(right_col, pos, width),
    )
    return size(matches) / size(positions)
