"""Queries that run each operator with its production settings, as functions of ``(spark, data_folder)``.

The folder contains ``documents.parquet`` and, for some queries, ``labels.parquet`` or ``embeddings.parquet``.
Large outputs are reported as checksums so that results can be compared across runs or engines. Where a
query can be expressed in SQL, a constant next to it holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, sha2, size

from playfactor.llm import (
    exact_dedup,
    katz,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    token_store,
    top_k,
)
from playfactor.llm.byte_bpe import BytePairCodec
from playfactor.llm.frames import in_fold
from playfactor.llm.minhash import SimilarityConfig
from playfactor.llm.tokens import Vocabulary, tokenizer_file
from playfactor.runtime.files import join
from playfactor.runtime.scratch import Scratch

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(join(data_folder, f"{table}.parquet"))


def shard_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating identical texts where capacity allows."""
    with Scratch(spark) as scratch:
        text_stats = scratch.table(sharding.measure_texts(read(spark, data_folder)))
        assignment = sharding.assign_shards(
            text_stats,
            sharding.build_star_edges(text_stats, "digest"),
            scratch,
            shards=16,
        )
        checksums = text_stats.groupBy("doc_id").agg(
            F.min("text_crc32").alias("text_crc32")
        )
        return scratch.result(
            assignment.join(checksums, "doc_id").selectExpr(
                "doc_id",
                "size",
                "text_crc32",
                "'bytes' AS law",
                "shard",
                "slot",
                "int(NULL) AS grown_shard",
            )
        )


def store_token_ids(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all documents to a compressed token store, then read back each one's offset, token count and checksum."""
    vocabulary = Vocabulary.load(tokenizer_file(WORD_VOCABULARY))
    with Scratch(spark) as scratch:
        store = token_store.write_token_store(
            read(spark, data_folder), vocabulary, 1, scratch.path("tokens")
        )
        summary_exprs = (
            "doc_id",
            "start",
            "length(ids) DIV 4 AS n_tokens",
            "crc32(ids) AS ids_crc32",
        )
        return scratch.result(store.read(as_bytes=True).selectExpr(*summary_exprs))


def score_with_katz_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram backoff model, holding out 10% from training."""
    held_out = in_fold(0, 10)
    with Scratch(spark) as scratch:
        model, corpus = katz.train_katz(
            read(spark, data_folder),
            scratch.path("katz"),
            scratch,
            2,
            training=~held_out,
        )
        train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
        return scratch.result(
            model.score(corpus, scratch).select(
                "doc_id",
                held_out.alias("held_out"),
                "n_tokens",
                "n_known",
                train_tokens,
                "base_score",
                "score",
            )
        )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.steps, c.steps), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th id, after flooring values to multiples of 1/64."""
    with Scratch(spark) as scratch:
        vectors = scratch.table(
            top_k.quantize(read(spark, data_folder, "embeddings"), scale=64)
        )
        return scratch.result(
            top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
        )


MARK_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text
    ) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def mark_near_copies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group near-duplicates into connected components, at 85% or higher Jaccard similarity of five-word shingles."""
    with Scratch(spark) as scratch:
        return scratch.result(
            near_dedup.mark_near_copies(
                read(spark, data_folder), scratch, SimilarityConfig(percent=85)
            )
        )


def score_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = read(spark, data_folder)
    held_out = in_fold(1, 3)
    model = quality.fit_quality_model(
        docs, read(spark, data_folder, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def byte_pair_round_trip(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning hashes of the token ids and decoded bytes."""
    round_tripped = BytePairCodec.load(tokenizer_file(BYTE_RANKS)).round_trip(
        read(spark, data_folder)
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


MARK_EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def mark_exact_copies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load all documents into a new digest index and mark which one to keep in each group of exact duplicates."""
    with Scratch(spark) as scratch, exact_dedup.DigestIndex(
        spark, scratch.path("digests")
    ) as index:
        marked = exact_dedup.mark_exact_duplicates(
            read(spark, data_folder), index, scratch
        )
        return scratch.result(
            marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
        )


def pack_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split documents into chunks and assign each chunk a position in a 2,048-token sequence."""
    chunks = packing.split_into_chunks(
        read(spark, data_folder),
        Vocabulary.load(tokenizer_file(WORD_VOCABULARY)),
        end_id=0,
    )
    with Scratch(spark) as scratch:
        checksummed_chunks = scratch.table(
            chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
        )
        return scratch.result(packing.assign_sequences(checksummed_chunks))


def scan_for_secrets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's match count per rule, a hash of those spans, and all spans including ``random`` ones."""
    docs = read(spark, data_folder)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(docs, secret_scan.fit_cutoffs(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(secret_scan.spans_as_text(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        secret_scan.spans_as_text(col("spans")).alias("spans"),
    )
