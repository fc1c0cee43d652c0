"""Jobs that run each corpus operator on its input table and return counts and digests for auditing the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm import host_quality, secret_scan
from cohortwatch.llm.chat_reading import digest_conversations
from cohortwatch.llm.chat_trees import build_chat_trees
from cohortwatch.llm.collocations import mine_collocations
from cohortwatch.llm.decontamination import find_contamination
from cohortwatch.llm.html_extraction import extract_main_text
from cohortwatch.llm.packing import chunk_documents, pack_pieces
from cohortwatch.llm.paragraph_dedup import remove_repeated_paragraphs
from cohortwatch.llm.simhash import with_components, with_fingerprints
from cohortwatch.llm.suffix_dedup import remove_duplicate_substrings
from cohortwatch.llm.token_alignment import align_tokens
from cohortwatch.llm.token_counts import with_token_counts
from cohortwatch.llm.token_links import TokenLinks
from cohortwatch.llm.warc import read_archive, write_archive
from cohortwatch.sources.tables import read_table
from cohortwatch.sources.workspace import new_folder_path


def audit_chat_trees(conversations: DataFrame) -> DataFrame:
    """Merge conversations into prefix trees, then reconstruct each conversation and compute its digest."""
    return digest_conversations(build_chat_trees(conversations, in_order=True))


def place_documents(documents: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Return each document chunk's packed position and token ID checksum, plus the IDs if ``keep_ids`` is set."""
    pieces = chunk_documents(documents).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_id_cols = ["ids"] if keep_ids else []
    return pack_pieces(pieces.select(*columns, *token_id_cols)).select(
        *columns, "sequence_id", "offset", *token_id_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return place_documents(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    items_sha256 = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        items_sha256,
        "contaminated",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 100-byte substrings that occur earlier in the corpus."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text statistics and the failure rate of its source."""
    stats_df = host_quality.with_text_statistics(
        _read_documents(spark, data_dir, "source")
    ).drop("text")
    verdict_cols = ["base_failed", "kept", "source", "host_rate", "host_verdict"]
    return host_quality.with_quality_verdicts(stats_df).select(
        "doc_id", *host_quality.STATISTICS, *verdict_cols
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove copied passages and near-duplicates of earlier paragraphs from each document."""
    n_removed = F.zeroifnull(F.octet_length("text") - F.octet_length("kept_text")).cast(
        "long"
    )
    return remove_repeated_paragraphs(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("kept_text").alias("text"),
        n_removed.alias("n_removed"),
        "n_paragraph_bytes",
        (n_removed - F.col("n_paragraph_bytes")).alias("n_passage_bytes"),
        _array_size("removed").alias("n_spans"),
        "n_removed_paragraphs",
        "repeats_of",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 3."""
    components_df = with_components(
        with_fingerprints(_read_documents(spark, data_dir)).drop("text")
    )
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full match spans of the credentials in each document, and count the matches for each base rule."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return secret_scan.find_secrets(
        _read_documents(spark, data_dir), with_context=True
    ).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its records."""
    archive_dir = output_dir or new_folder_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies, and weight the alignment links by document frequency."""
    return TokenLinks(
        align_tokens(_read_documents(spark, data_dir)).drop("text")
    ).scores()


def top_collocations(
    spark: SparkSession, data_dir: str, *, top: int = 2000
) -> DataFrame:
    """List the top bigram and trigram collocations for each language."""
    return mine_collocations(_read_documents(spark, data_dir, "lang"), top)


def document_lengths(
    spark: SparkSession, data_dir: str, *, max_tokens: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of ``max_tokens``."""
    counts_df = with_token_counts(_read_documents(spark, data_dir))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
