"""Queries that run the corpus operators on the standard tables in a data directory.

Every query takes ``(spark, data_dir)`` and runs over a whole table: ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``pages`` (``page_id``, ``url``) or ``embeddings`` (``vec_id``,
``embedding``). The two vocabulary files are looked up in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.llm.bpe import encode_texts
from tabforest.llm.hamming_search import find_nearest_neighbors, sign_code
from tabforest.llm.jaccard_join import JaccardJoin
from tabforest.llm.language_id import fit_language_model
from tabforest.llm.packing import pack_documents
from tabforest.llm.quality import evaluate_quality
from tabforest.llm.surrogates import with_surrogates
from tabforest.llm.token_counts import with_token_counts
from tabforest.llm.token_files import read_token_files, write_token_files
from tabforest.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tabforest.sources.scratch import create_scratch_folder
from tabforest.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

SURROGATE_KEY_SETTING = "spark.tabforest.surrogate.secret"


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. Override the public default for real data."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public key for trials")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded text."""
    return encode_texts(
        documents(spark, data_dir), WORD_TOKENIZER, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and group thresholds."""
    return evaluate_quality(documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir).withColumn(
        "held_out", is_held_out.eqNullSafe(True)
    )
    model = fit_language_model(docs.filter("NOT held_out"), PIECE_VOCABULARY)
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to entropy-coded token files, then read back and summarize them."""
    path = f"{create_scratch_folder(spark, 'token-files')}/corpus"
    write_token_files(documents(spark, data_dir), path, WORD_TOKENIZER, END_ID)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by Hamming distance on sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return find_nearest_neighbors(
        codes, codes.filter("vec_id % 100 = 0"), k=10, id_col="vec_id"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    counts_df = with_token_counts(documents(spark, data_dir), PIECE_VOCABULARY)
    return counts_df.select("doc_id", "n_tokens")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return JaccardJoin(documents(spark, data_dir)).classes()


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and return the text and replaced spans."""
    pseudonymized_df = with_surrogates(documents(spark, data_dir), surrogate_key(spark))
    return pseudonymized_df.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return pack_documents(documents(spark, data_dir), WORD_TOKENIZER, END_ID).drop(
        "token_ids"
    )
