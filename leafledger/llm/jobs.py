"""Jobs that run the corpus operators on a folder of documents, labels, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    sha2,
    size,
    try_sum,
    when,
)

from leafledger.defaults import SEED
from leafledger.llm import packing, recipe
from leafledger.llm.collocations import rank_collocations
from leafledger.llm.exact_search import ApproximationFile
from leafledger.llm.fingerprints import add_fingerprints
from leafledger.llm.frequent_phrases import count_frequent_phrases
from leafledger.llm.html_extraction import extract_main_text
from leafledger.llm.learned_index import LearnedIndex
from leafledger.llm.licenses import scan_licenses
from leafledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from leafledger.llm.recipe import read_table
from leafledger.llm.sharding import assign_shards, rendezvous_shard
from leafledger.llm.texts import text_or_empty
from leafledger.llm.vector_codes import MAX_ERROR, Codebooks
from leafledger.llm.vectors import to_fixed_point
from leafledger.llm.warc_reader import read_archives, resolve_revisits
from leafledger.llm.warc_writer import PAGE_ID_FIELD, write_archives
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize, new_scratch_path

_IS_QUERY = "vec_id % 100 = 0"
_SHARDS = 40
_RECORD_OVERHEAD = 16


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 fixed-point inner products for vectors whose ID is a multiple of 100."""
    vectors = to_fixed_point(read_table(spark, folder, "embeddings"))
    return ApproximationFile.build(vectors).search(vectors.filter(_IS_QUERY))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses each document names or quotes, and the positions of the base phrases."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams, and flag which ones to keep."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41.

    ``law`` tells consumers that shards are assigned by key, not balanced by bytes or rows. Null
    text has the same size and checksum as an empty string.
    """
    content = text_or_empty().cast("binary")
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(content).cast("long") + _RECORD_OVERHEAD).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", [1] * (_SHARDS + 1))
    return assign_shards(digests, "doc_id", [1] * _SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    documents = read_table(spark, folder, "documents")
    chunks = packing.cut_into_pieces(documents, tokenizer)
    digests = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, packing.estimate_group_count(documents))


def nearest_neighbours(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Find 10 approximate nearest neighbours for each vector whose ID is a multiple of 100.

    ``least_chance`` is the probability threshold for probing a partition. ``recall`` is measured at
    that threshold on 256 held-out queries, or on all queries if there are fewer than 512.
    """
    vectors = read_table(spark, folder, "embeddings")
    index = LearnedIndex.build(vectors, seed=seed)
    queries = vectors.filter(_IS_QUERY)
    min_probability, recall = index.tune(queries)
    neighbours = index.search(queries, min_probability)
    return neighbours.withColumns(
        {"least_chance": lit(min_probability), "recall": lit(recall)}
    )


def warc_round_trip(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    location = location or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), location)
    page_id = col("fields")[PAGE_ID_FIELD.lower()].cast("long")
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
        "holder": page_id,
    }
    records = read_archives(spark, location).withColumns(
        payload_columns | {"page_id": page_id}
    )
    metadata = records.select(
        "page_id", "record_type", "record_id", "refers_to", *payload_columns
    )
    refers_to = when(col("record_type") == "revisit", col("holder")).alias("refers_to")
    return resolve_revisits(materialize(metadata), list(payload_columns)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, toxic sentence count and first toxic sentence span."""
    documents = read_table(spark, folder, "documents")
    model = recipe.train_toxicity_model(documents, read_table(spark, folder, "labels"))
    first_span = get("offending", 0)
    return model.score(documents).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("offending").alias("n_offending"),
        first_span["start"].alias("offence_start"),
        first_span["length"].alias("offence_length"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article as plain text, with site boilerplate removed."""
    return extract_main_text(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Return the number of words sampled from each document, alongside its source's target."""
    plan = recipe.plan_source_mix(read_table(spark, folder, "documents"), seed)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize vectors with eight 16-entry codebooks, reporting the error per vector and label."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = Codebooks.fit(vectors)
    encoded = materialize(codebooks.encode(vectors).drop("embedding"))
    label_errors = encoded.groupBy(col("label").alias("summed")).agg(
        try_sum("error").alias("total")
    )
    return join_totals(
        encoded, label_errors, col("label").eqNullSafe(col("summed"))
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        coalesce("total", lit(MAX_ERROR)).alias("label_error"),
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations per language among phrases occurring at least 100 times."""
    return rank_collocations(
        count_frequent_phrases(read_table(spark, folder, "documents"))
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint for each document, used to estimate pairwise similarity."""
    return add_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )
