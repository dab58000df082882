"""Predefined corpus queries that run each operator with standard parameters, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from daymark.frames import ensure_parallelism
from daymark.llm.decontamination import find_contamination
from daymark.llm.digests import EMPTY_SHA256, compute_id_list_digests
from daymark.llm.embedding_duplicates import find_embedding_duplicate_groups
from daymark.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    sample_documents,
    add_importance_weights,
)
from daymark.llm.language import identify_languages, train_language_model
from daymark.llm.line_dedup import deduplicate_lines
from daymark.llm.near_duplicates import find_near_duplicate_groups
from daymark.llm.neighbours import nearest_neighbours
from daymark.llm.packing import pack_documents
from daymark.llm.prefix_trie import build_prefix_trie
from daymark.llm.secret_scan import FIXED_PATTERNS, find_secrets, starter_grammar
from daymark.llm.sentence_pieces import SentencePieces
from daymark.llm.starter_labels import starter_urls
from daymark.llm.tables import read_corpus_table, tokenizer_path
from daymark.llm.token_counts import count_tokens
from daymark.llm.url_filter import ALLOW, BLOCK, classify_urls, train_url_model

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, folder, "documents"))


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    """Format full matches as kind:start:end, sorted by start, then ``FIXED_PATTERNS`` order with learned kinds last."""

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(
            array_append(lit(list(FIXED_PATTERNS)), span["kind"]), span["kind"]
        )
        formatted = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"].alias("start"),
            rank.alias("rank"),
            formatted.alias("written"),
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["written"], ",")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match count per fixed pattern, a digest of those matches, and all spans and formats."""
    formats = transform(
        "secrets",
        lambda span: concat_ws(":", span["format"], F.round(span["score"], 1)),
    )
    return find_secrets(_read_documents(spark, sf_dir), starter_grammar()).select(
        "doc_id",
        *[
            size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_PATTERNS
        ],
        sha2(_format_spans(_filter_secrets_by_kind(*FIXED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
        array_join(formats, ",").alias("formats"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        _read_documents(spark, sf_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the removed line count."""
    deduplicated_df = deduplicate_lines(read_corpus_table(spark, sf_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_lines_removed")


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = SentencePieces(spark, tokenizer_path(PIECE_MODEL))
    encoded_df = model.encode_checked(_read_documents(spark, sf_dir))
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("bigint").alias("n_pieces"),
        "round_trip",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's offsets in both and its token id checksum."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def neighbour_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), count=20
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at 0.85 Jaccard similarity of three-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, threshold=0.85
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's duplicate count and group within its label, at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, sf_dir, "embeddings"), 0.93, scope_column="label"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = _read_documents(spark, sf_dir).withColumn("held_out", held_out)
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on the starter labels."""
    classified_df = classify_urls(
        read_corpus_table(spark, sf_dir, "pages"),
        train_url_model(starter_urls(spark)),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    documents = _read_documents(spark, sf_dir)
    target = read_corpus_table(spark, sf_dir, "benchmark")
    weighted_df = add_importance_weights(
        documents,
        ImportanceModel.fit(documents, target, HashedNgrams(shortest=1, longest=1)),
    )
    sampled_df = sample_documents(
        weighted_df.select("doc_id", "n_words", "n_features", "weight"),
        percent=10,
        seed=2024,
    )
    return sampled_df.drop("n_words")


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node's members, subtree totals and a digest of the conversations that end at it."""
    trie = build_prefix_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    digests_df = compute_id_list_digests(
        trie.endings(), node_keys, "member", "ends_sha256"
    )
    return (
        trie.nodes.drop("n_chars", "digest")
        .join(digests_df, node_keys, "left")
        .fillna(EMPTY_SHA256, ["ends_sha256"])
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams shared with the benchmark, and summarise the matching items."""
    matches_df = find_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    summary_columns = {
        "n_items": size("item_ids").cast("bigint"),
        "items_sha256": sha2(item_ids_csv, 256),
    }
    return matches_df.withColumns(summary_columns).select(
        "doc_id", "n_words", "n_hit", *summary_columns, "contaminated"
    )
