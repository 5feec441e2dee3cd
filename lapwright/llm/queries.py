"""Predefined queries. Each takes a session and a data directory, and runs one operator over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.llm.attention import GatedAttention
from lapwright.llm.embedding_dedup import find_embedding_duplicates
from lapwright.llm.filter_audit import audit_filters
from lapwright.llm.merkle import Manifest, compute_root_from_proof
from lapwright.llm.minhash import find_near_duplicates
from lapwright.llm.mixing import assign_cyclic_weights, mix_sources
from lapwright.llm.mixture_packing import pack_mixture
from lapwright.llm.neighbour_graph import NeighbourGraph
from lapwright.llm.packing import pack_pieces, build_training_sequences
from lapwright.llm.quality import fit_quality_model, score_quality
from lapwright.llm.suffix_dedup import remove_duplicate_spans
from lapwright.llm.text_filters import (
    FILTER_FLAGS,
    compute_filter_flags,
    with_manual_labels,
)
from lapwright.llm.tokens import SharedTokenizer, tokenize_and_chunk, tokenizer_path
from lapwright.llm.warc import read_archive, write_archive
from lapwright.operators.joins import salted_join
from lapwright.session import apply_defaults
from lapwright.sources.scratch import scratch_path, stage, stage_lookup
from lapwright.sources.tables import source_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
MIXTURE_END_ID = 1
SEQUENCE_TOKENS = 2048

# DuckDB reference SQL for three of the queries. The tests use it to compute the expected results.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM originals
"""
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, size AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""
FILTER_STEPS_SQL = r"""
WITH RECURSIVE texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body FROM documents),
judged AS (
    SELECT part, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        concat(if(len(words) < 50, 'A', ''), if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''), if(doc_id > earliest, 'E', '')) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM (SELECT *, min(doc_id) OVER (PARTITION BY body) AS earliest FROM texts)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, strpos(filter_order, letter)::INTEGER AS step, letter
    FROM orders JOIN letters ON length(filter_order) = 5),
fates AS (
    SELECT *, contains(fails, letter) AS failing, translate(fails, left(filter_order, step - 1), '') = fails AS arrives
    FROM (SELECT part, fails, good, toxic, count(*) AS docs FROM judged GROUP BY ALL), steps),
counts AS (
    SELECT part, filter_order, step, letter,
        sum(if(arrives AND NOT failing, docs, 0))::BIGINT AS kept,
        sum(if(arrives AND failing, docs, 0))::BIGINT AS removed,
        sum(if(failing AND NOT arrives, docs, 0))::BIGINT AS redundant,
        sum(if(fails = letter, docs, 0))::BIGINT AS unique_fails,
        sum(if(arrives AND failing AND good, docs, 0))::BIGINT AS good_lost,
        sum(if(arrives AND failing AND toxic, docs, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
FROM counts
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` from the data directory."""
    apply_defaults(spark)
    return spark.read.parquet(source_path(data_dir, name))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of every document chunk."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with their CRC32 checksum."""
    return pack_pieces(
        _tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents as ``build_packing_manifest`` does, and return each sequence with its token ids."""
    return build_training_sequences(
        pack_pieces(_tokenize_documents(docs), SEQUENCE_TOKENS)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_EPOCHS,
        carry=["source"],
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back. Revisits report the size and digest of the referenced response."""
    archive_dir = scratch_path(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = stage(
        read_archive(spark, archive_dir).select(
            F.coalesce("refers_to", "record_id").alias("response_id"),
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisited = responses.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    )
    originals = stage_lookup(
        revisited.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = salted_join(revisits, originals, ["response_id"], ["page_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and duplicate group at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), 20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the held-out third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(docs, data_dir), keep_text=False)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(docs: DataFrame, data_dir: str) -> GatedAttention:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the third held out for evaluation."""
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout()),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by five-word shingles and a similarity of 0.75."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def verify_against_manifest(docs: DataFrame, delivered_docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``docs`` and verify each document's row in ``delivered_docs`` against the root."""
    versions = Manifest.build(docs).versions(delivered_docs)
    computed_root = F.coalesce(
        F.element_at("copies", -1),
        compute_root_from_proof(F.col("leaf"), F.col("proof")),
    ).alias("folded_root")
    proof_digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    roots = versions.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, computed_root
    )
    return roots.withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each text filter (A to E) removes per source, at every step of every filter order."""
    flags = compute_filter_flags(read_corpus_table(spark, data_dir, "documents"))
    labelled = with_manual_labels(flags, read_corpus_table(spark, data_dir, "labels"))
    loss_columns = {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    return audit_filters(
        labelled, dict(zip("ABCDE", FILTER_FLAGS)), F.col("source"), loss_columns
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into full 2,048-token sequences, each preserving every source's share of tokens."""
    tokenizer = SharedTokenizer.read(
        spark, tokenizer_path(TOKENIZER), MIXTURE_END_ID, by_word=True
    )
    chunks = pack_mixture(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID, by_word=True
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
