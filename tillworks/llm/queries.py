"""Predefined queries that each apply one operator to a full table with standard settings.

Each takes a SparkSession and a directory containing the ``documents``, ``labels``, ``embeddings``
and ``pages`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from tillworks.llm import (
    approximation_files,
    byte_bpe,
    katz,
    language_id,
    learned_partitions,
    main_text,
    packing,
    quality_rules,
    simhash,
    url_templates,
)
from tillworks.llm.inputs import in_fold, get_tokenizer_path
from tillworks.llm.url_templates import ALLOW, BLOCK, UrlRule
from tillworks.sources.feeds import read_feed

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB reference query for ``exact_neighbours``. Not intended to scale.
EXACT_NEIGHBOURS_SQL = """
WITH scaled AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM scaled AS q JOIN scaled AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of both outputs."""
    vocabulary = byte_bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    documents = read_feed(spark, sf_dir, "documents")
    return byte_bpe.encode(documents, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a Katz backoff model on six of seven folds and score all documents."""
    return katz.train_and_score(read_feed(spark, sf_dir, "documents"), ~in_fold(7, 2))


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_feed(spark, sf_dir, "embeddings")
    index = learned_partitions.build_index(embeddings)
    return learned_partitions.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with its checksum."""
    documents = read_feed(spark, sf_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        documents, get_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train quality rules on the labels of four of five folds and score all documents."""
    documents = read_feed(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = quality_rules.train(
        documents, read_feed(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = quality_rules.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_feed(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 exact nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_feed(spark, sf_dir, "embeddings")
    index = approximation_files.build_approximation_file(embeddings)
    return approximation_files.search(
        index, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page URL using a template tree labelled by rules and suspect keywords."""
    pages = read_feed(spark, sf_dir, "pages")
    return url_templates.judge(
        pages, URL_RULES, url_templates.suspect_label(col("url"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train language centroids on two of three folds and predict each document's language."""
    documents = read_feed(spark, sf_dir, "documents")
    held_out = in_fold(3, 1)
    model = language_id.train(documents.filter(~held_out))
    predictions = language_id.identify(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with markup-derived labels."""
    pages = read_feed(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.extract(pages, main_text.train(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
