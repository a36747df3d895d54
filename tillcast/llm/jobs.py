"""Corpus jobs. Each applies one operator to a full table with its production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.centroids import ITERATIONS, N_CLUSTERS, cluster_embeddings
from tillcast.llm.chats import format_chats, extract_loss_text, parse_chat
from tillcast.llm.columns import WORD_PATTERN
from tillcast.llm.decontamination import find_leaks
from tillcast.llm.jaccard import group_near_duplicates
from tillcast.llm.licences import distinct_labels, scan_licences
from tillcast.llm.lines import MIN_DOCUMENTS, remove_repeated_lines
from tillcast.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_pieces
from tillcast.llm.periodic_runs import MIN_WORDS, find_periodic_runs
from tillcast.llm.quality import apply_quality_rules
from tillcast.llm.simhash import RADIUS, group_by_simhash
from tillcast.llm.tables import read_table
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from tillcast.sources.tables import create_small_df

TOKENIZER = "byte_bpe_50k.json"

# Quality rules and licence phrases that are also reported separately.
BASE_RULES = ("too_short", "repeated_phrases")
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

URL_RULES = [
    {"action": BLOCK, "host": "net", "path": "/"},
    {"action": ALLOW, "host": "example.net", "path": "/en/"},
    {"action": BLOCK, "host": "example.com", "path": "/de/"},
    {"action": ALLOW, "host": "org", "path": "/fr/"},
]


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under the TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a tokenizer file, or set TOKENIZER_DIR to where {TOKENIZER} is"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed quality rules and `kept` flag.

    `base_failed` marks documents under 50 words or with over half their words in repeated phrases.
    """
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.exists("failed_rules", lambda name: name.isin(*BASE_RULES)).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ID CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_file or get_default_tokenizer_path(), capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def line_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Return the span and token count of each line, along with its document's total token count."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs, tokenizer_file or get_default_tokenizer_path(), rule=rule
    )
    lines = token_counts.select(
        "doc_id",
        F.col("n_tokens").alias("doc_tokens"),
        F.posexplode("sections").alias("line_no", "line"),
    )
    return lines.select("doc_id", "doc_tokens", "line_no", "line.*").drop("name")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing each match's item, distance and span."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    leak = F.struct("item_id", "distance", "start", "end")
    leaks = leaks.agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    rules = create_small_df(spark, URL_RULES, RULE_SCHEMA)
    return filter_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and return digests of its re-parsed turns and loss-masked text."""
    return compute_chat_digests(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Compute the `chat_digests` output for a DataFrame of turns.

    SHA-256 cannot be merged from partial digests, so unlike the formatting step, this check
    collects each conversation's full text into a single row.
    """
    part_loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias(
        "trained"
    )
    parts = F.sort_array(F.collect_list(F.struct("part", "formatted", part_loss_text)))
    chats = format_chats(turns).groupBy("conv_id").agg(parts.alias("parts"))
    formatted, loss_text = (
        F.concat_ws("", f"parts.{name}") for name in ("formatted", "trained")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return chats.withColumn("turns", parse_chat(formatted)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and reuse restriction score (0 to 1).

    The `base` columns and the word positions cover only the three most common notice phrases.
    """
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("bigint").alias("n_base"),
        F.array_min(base_findings.word).alias("first_word"),
        F.array_max(base_findings.word).alias("last_word"),
        F.array_join(distinct_labels(base_findings), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def line_dedup_report(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return each document's count of dropped repeated lines and the cleaned text's SHA-256."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents by the exact Jaccard similarity of their word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, percent
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, using a 25% holdout split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
        "offending",
    )


def periodic_run_report(
    spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each document's periodic run count, longest run, and run and collapsed-text digests."""
    return summarise_runs(read_table(spark, data_dir, "documents"), min_words)


def summarise_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Compute the `periodic_run_report` output for a DataFrame of documents.

    Ties for the longest run resolve to the first. The digests cover one `start,length,period` line
    per run, and the remaining words joined by single spaces.
    """
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    collapsed_text = F.array_join(
        F.regexp_extract_all("collapsed", F.lit(WORD_PATTERN), 0), " "
    )
    longest_run = F.expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return (
        find_periodic_runs(docs, min_words)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2(collapsed_text, 256).alias("collapsed_sha256"),
        )
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each embedding's cluster and squared distance, with inertias and centroid SHA-256."""
    clustering = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), n_clusters, iterations
    )
    centroid_csv = F.array_join(F.col("centroid").cast("array<string>"), ",")
    clusters = clustering.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.centroids.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    # Safe to broadcast: there is one row per cluster, and the cluster count has been validated.
    return clustering.assignments.join(F.broadcast(clusters), "cluster").select(
        *clustering.assignments.columns, "cluster_inertia", "inertia", "centroid_sha256"
    )


def simhash_duplicates(
    spark: SparkSession, data_dir: str, radius: int = RADIUS
) -> DataFrame:
    """Return each document's hex SimHash and its group of fingerprints within `radius`."""
    groups = group_by_simhash(read_table(spark, data_dir, "documents"), radius=radius)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
