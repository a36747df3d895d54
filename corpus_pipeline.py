"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All but the last return exactly the columns
of `documents`. Null text is treated as empty, long texts are never truncated, and every stage
accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.columns import WORD_PATTERN
from tillcast.llm.decontamination import decontaminate
from tillcast.llm.jaccard import drop_near_duplicates
from tillcast.llm.jobs import get_default_tokenizer_path
from tillcast.llm.lines import remove_repeated_lines
from tillcast.llm.packing import tokenize_and_split, pack_pieces
from tillcast.llm.tables import passing_results, read_table
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources import files
from tillcast.sources.arrivals import compute_files_fingerprint
from tillcast.sources.versions import VersionStore
from tillcast.sources.workspace import resolve_output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INPUTS = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows scoring 0.3 or more.

    Scores depend only on the text, so duplicate rows and null ids need no special handling.
    If no document is labelled toxic, nothing is dropped.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs.select(COLUMNS), model)
        .filter("NOT is_toxic")
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents this leaves empty.

    `n_chars` is recomputed for modified texts. Rows with no removed lines are unchanged, including
    their nulls. Duplicate rows count as one document.
    """
    cleaned = remove_repeated_lines(
        docs.select(*COLUMNS, F.isnull("text").alias("was_null"))
    )
    is_unchanged = F.col("n_dropped") == 0
    updated_columns = {
        "text": F.when(~F.col("was_null"), F.col("text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
    }
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumns(updated_columns)
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate group (Jaccard >= 0.8 on 5-word shingles).

    Rows with no words or a null id are never grouped. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 25% of its words edited.

    Line dedup can remove the middle of a frequently quoted item, so 16-word passages also match.
    Duplicate rows are kept or dropped together, and rows with a null id are checked by their text.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontaminate(docs.select(COLUMNS), benchmark, passage_words=16)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces with token `ids` and pack them into 2,048-token sequences.

    An empty text yields only the EOS token. Use `assemble_sequences` to build the sequences.
    """
    pieces = tokenize_and_split(docs, get_default_tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result to Parquet.

    Each stage writes to its own subfolder of `output_dir`. A rerun with the same folder resumes
    after the last completed stage, unless any file of the input tables has changed.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_marker = "_INPUTS-" + compute_files_fingerprint(
        spark, *[f"{sf_dir}/{name}.parquet" for name in INPUTS]
    )
    for name, stage in STAGES:
        store = VersionStore(spark, f"{folder}/{name}")
        if not (
            (latest := store.latest())
            and files.exists(spark, f"{latest.path}/{input_marker}")
        ):
            with store.writing(store.next_number()) as path, passing_results(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
                files.mark(spark, f"{path}/{input_marker}")
        docs = spark.read.parquet(store.latest().path)
    return docs
