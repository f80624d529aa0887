"""Corpus jobs. Each job applies one operator to full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions.values import literal
from tarnwatch.llm import (
    embeddings,
    lines,
    pieces,
    quality,
    ranked_search,
    secret_scan,
    simhash,
)
from tarnwatch.llm.alignment import align_documents
from tarnwatch.llm.decontamination import contamination_report
from tarnwatch.llm.passages import MIN_CUT_WORDS, MatchConfig, remove_repeats
from tarnwatch.llm.phrase_index import WINDOW_WORDS, build_index
from tarnwatch.llm.suffix_dedup import MIN_BYTES, remove_repeated_spans
from tarnwatch.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELLED_FINDINGS,
    LABELS,
    PAGES,
    read_documents,
    tokenizer_path,
)
from tarnwatch.llm.token_counts import compute_prefix_token_counts
from tarnwatch.llm.tokenizer_pair import TokenizerPair
from tarnwatch.llm.urls import classify_urls
from tarnwatch.operators.columns import select_columns
from tarnwatch.sources.tables import read_raw_table, read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Default URL allowlist and blocklist.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Hold out 20% of the documents from training so their labels can be used to evaluate the model.
_IS_HOLDOUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"


def quality_model(
    spark: SparkSession, data_dir: str, max_examples: int = quality.MAX_EXAMPLES
) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, LABELS).filter(f"NOT {_IS_HOLDOUT}")
    docs = read_documents(spark, data_dir)
    return quality.train_quality_model(docs, train_labels, max_examples=max_examples)


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = quality.MIN_SCORE,
    max_examples: int = quality.MAX_EXAMPLES,
) -> DataFrame:
    """Score the quality of each document and flag the documents in the holdout set."""
    model = quality_model(spark, data_dir, max_examples)
    docs = read_documents(spark, data_dir)
    scored = docs.select("doc_id", model.score(docs["text"]).alias("score"))
    prediction_expr = f"int(score >= {literal(min_score)})"
    return select_columns(
        scored, "doc_id", held_out=_IS_HOLDOUT, score="score", predicted=prediction_expr
    )


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_probability: float = secret_scan.MIN_PROBABILITY,
) -> DataFrame:
    """Scan documents for credentials, with a false-positive filter trained on labelled findings."""
    model = secret_scan.train_secret_model(
        read_table(spark, data_dir, LABELLED_FINDINGS)
    )
    docs = read_table(spark, data_dir, DOCUMENTS)
    return secret_scan.scan_secrets(
        docs, model, path="source", min_probability=min_probability
    )


def substring_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: float = MatchConfig.similarity,
    min_cut_words: int = MIN_CUT_WORDS,
) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping them in the first document they appear in."""
    docs = read_documents(spark, data_dir)
    return select_columns(
        remove_repeats(docs, MatchConfig(similarity=similarity), min_cut_words),
        "doc_id",
        "text",
        "removed",
        "has_repeats",
        n_removed="bigint(size(removed))",
        removed_bytes="aggregate(removed, 0L, (n, cut) -> n + cut.end - cut.start)",
        n_spared="bigint(size(spared))",
    )


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_documents: int = lines.MIN_DOCUMENTS,
    keep_first: bool = False,
) -> DataFrame:
    """Return each document's boilerplate line count and a checksum of the remaining text."""
    docs = read_documents(spark, data_dir)
    bitmaps = lines.compute_keep_bitmaps(
        docs, min_documents=min_documents, keep_first=keep_first
    )
    return select_columns(
        lines.apply_bitmaps(docs, bitmaps),
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_sha256="sha2(coalesce(text, ''), 256)",
    )


def simhash_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.simhash_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0'))"
    return select_columns(
        groups, "doc_id", fingerprint=hex_expr, component_id="component_id"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
    default: str = "allow",
) -> DataFrame:
    """Classify each page as allowed or blocked using the longest rule that matches its URL."""
    return classify_urls(
        read_table(spark, data_dir, PAGES), allow, block, default=default
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Count the words in each document that overlap with benchmark passages."""
    index = build_index(read_documents(spark, data_dir))
    benchmark = read_table(spark, data_dir, BENCHMARK)
    return select_columns(
        contamination_report(index, benchmark, window=window, slop=slop),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def embedding_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cosine: float = embeddings.MIN_COSINE,
    recall: float = embeddings.TARGET_RECALL,
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and keep one per group."""
    vectors = select_columns(
        read_raw_table(spark, data_dir, EMBEDDINGS),
        "embedding",
        vec_id="bigint(vec_id)",
    )
    return embeddings.embedding_groups(vectors, min_cosine=min_cosine, recall=recall)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    counts = compute_prefix_token_counts(
        read_documents(spark, data_dir), tokenizer_path(tokenizer)
    )
    return select_columns(
        counts, "doc_id", "n_bytes", "n_tokens", over_limit=f"n_tokens > {limit}"
    )


def piece_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PIECE_TOKENIZER,
    dropout: float = pieces.DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and check the round trip."""
    docs = read_documents(spark, data_dir)
    return pieces.encode_documents(
        docs, tokenizer_path(tokenizer), dropout=dropout, seed=seed
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Count each document's bytes in long duplicate spans and checksum the remaining bytes."""
    return select_columns(
        remove_repeated_spans(read_documents(spark, data_dir), min_bytes),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def lexical_search(
    spark: SparkSession, data_dir: str, *, top: int = ranked_search.TOP_K
) -> DataFrame:
    """Return the top documents by BM25 score for each benchmark item."""
    index = ranked_search.build_impact_index(read_documents(spark, data_dir))
    return ranked_search.search(index, read_raw_table(spark, data_dir, BENCHMARK), top)


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    byte_tokenizer: str = BYTE_TOKENIZER,
    piece_tokenizer: str = PIECE_TOKENIZER,
) -> DataFrame:
    """Align two tokenizations of each document and report how frequent the aligned pairs are."""
    tokenizer_pair = TokenizerPair.load(
        tokenizer_path(byte_tokenizer), tokenizer_path(piece_tokenizer)
    )
    return select_columns(
        align_documents(read_documents(spark, data_dir), tokenizer_pair),
        "doc_id",
        "n_a",
        "n_b",
        n_groups="bigint(size(link_counts))",
        n_links="bigint(size(link_counts))",
        n_best="bigint(size(array_remove(link_is_best, false)))",
        count_sum="aggregate(link_counts, 0L, (total, n) -> total + n)",
        groups_sha256="IF(n_a = 0, '', sha2(groups, 256))",
    )
