"""Link strings at edit distance 1 without pairwise comparison.

A *deletion signature* is a position plus the string left after deleting zero or one code points
there. Two distinct strings share a signature if and only if they differ by one insertion, deletion
or substitution, so no match is missed and no verification step is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    explode,
    least,
    lit,
    overlay,
    sequence,
    xxhash64,
)

from leafledger.operators.joins import join_totals
from leafledger.operators.skew import repartition_for_explode

# Signatures are prefiltered in blocks of this many positions; a typical text has about ten blocks.
_BLOCK_LENGTH = 8
_TYPICAL_BLOCK_COUNT = 10


def build_one_edit_edges(texts: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes whose texts are one edit apart.

    Texts must be distinct. Nodes sharing a signature are linked to the minimum node among them.
    Their texts differ in only one code point, so the alphabet size bounds each window partition.
    """
    texts = repartition_for_explode(
        texts.select(node_col, text_col).toDF("b", "text"),
        texts.count() * _TYPICAL_BLOCK_COUNT,
        "b",
    )
    position = col("position")
    signatures = (
        _find_candidate_blocks(texts)
        .withColumn("position", explode(sequence("start", "end")))
        .select("b", position, _delete_chars(position, col("removed")).alias("rest"))
    )
    # The hash comes first only because numbers sort faster than strings.
    signature_window = Window.partitionBy(xxhash64(position, "rest"), position, "rest")
    return signatures.select(F.min("b").over(signature_window).alias("a"), "b").filter(
        "a < b"
    )


def _find_candidate_blocks(texts: DataFrame) -> DataFrame:
    """Find the blocks of positions where a text may share a signature, which prunes most blocks.

    Texts that share a signature also match on post-deletion length and on everything outside its
    block. Comparing hashes is sufficient, since a collision only keeps an extra candidate block.
    """
    start = col("start")
    end = col("end")
    removed = col("removed")
    blocks = (
        texts.withColumn("removed", explode(lit([0, 1])))
        .withColumn("length", char_length("text") - removed)
        .filter("length >= 0")
        .withColumn("start", explode(sequence(lit(0), "length", lit(_BLOCK_LENGTH))))
        .withColumn("end", least(start + _BLOCK_LENGTH - 1, "length"))
        .withColumn(
            "outside",
            xxhash64("length", start, _delete_chars(start, end - start + removed)),
        )
    )
    shared_hashes = blocks.groupBy("outside").count().filter("count > 1")
    return join_totals(blocks, shared_hashes, "outside", "left_semi")


def _delete_chars(position: Column, count: Column) -> Column:
    """Delete ``count`` code points from ``text``, starting at the 0-based ``position``."""
    return overlay("text", lit(""), position + 1, count)
