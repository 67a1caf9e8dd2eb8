"""Query plans that run each operator with production settings on a data folder and report counts and digests.

Plans that can be expressed in SQL are followed by the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.llm.frames import text_or_empty
from telemere.llm.html_text import extract_main_text
from telemere.llm.jaccard_join import link_similar
from telemere.llm.packing import pack_documents
from telemere.llm.quality import QUALITY_METRICS, BaseRules, score_quality
from telemere.llm.quality_model import fit_quality_model
from telemere.llm.secret_scan import (
    LEARNED_KIND,
    PATTERN_KINDS,
    fit_format_model,
    label_examples,
    scan,
)
from telemere.llm.segmentation import sample_segmentations
from telemere.llm.substring_dedup import remove_repeated_passages
from telemere.llm.suffix_dedup import remove_repeated_bytes
from telemere.llm.token_counts import count_tokens
from telemere.llm.tokenizing import resolve_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512

# Maximum predicted probability of each defect for a document to be kept.
DEFECT_THRESHOLDS = {"junk": 0.5, "toxic": 0.5}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_quality_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a model fitted on the subset that has `quality` and `toxic` labels."""
    rules = BaseRules()
    defects = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return score_quality(
        docs,
        fit_quality_model(docs, labels, defects, rules.passed()),
        DEFECT_THRESHOLDS,
        rules,
    )


def with_secrets(docs: DataFrame) -> DataFrame:
    """Scan documents for secrets, using a format model fitted on the credentials that the fixed patterns match."""
    return scan(docs, fit_format_model(label_examples(docs)))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and add a CRC32 checksum of each piece's token ids."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credentials as `kind:start:end`, with counts and a digest of the fixed-pattern matches.

    Spans cover the full match, so an assignment starts at the variable name. They are sorted by that start, then kind.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        rank = F.array_position(F.lit([*PATTERN_KINDS, LEARNED_KIND]), span.kind)
        return F.struct(
            span.match_start,
            rank,
            F.concat_ws(":", span.kind, span.match_start, span.end).alias("entry"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["entry"], ","
        )

    return with_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings that occur in an earlier document, and hash the remainder."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS data FROM documents),
strings AS (
    SELECT doc, doc_id, position, hex(data[position:position]) AS byte, data[position:position + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS position FROM docs)),
owners AS (SELECT string, min(doc_id) AS owner FROM strings GROUP BY string),
judged AS (
    SELECT doc, position, byte, octet_length(string) = 50 AND doc_id IS DISTINCT FROM owner AS repeats
    FROM strings JOIN owners USING (string)),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY position ROWS 49 PRECEDING) AS removed FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY position) AS opens FROM covered)
SELECT docs.doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM docs LEFT JOIN runs USING (doc)
GROUP BY doc, docs.doc_id"""


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of others with a Jaccard similarity >= 0.8."""
    return link_similar(read_table(spark, folder, "documents").select("doc_id", "text"))


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda n: coalesce(array_to_string(words[n:n + 4], ' '), ''))) AS shingle
    FROM docs),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc, other.doc AS other
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc, other.doc, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))),
reached(doc, other) AS (
    SELECT * FROM links UNION SELECT reached.doc, links.other FROM reached JOIN links ON reached.other = links.doc)
SELECT doc_id,
    (SELECT min(member.doc_id) FROM reached JOIN docs member ON member.doc = other WHERE reached.doc = docs.doc)
        AS class_id,
    (SELECT count(*) - 1 FROM links WHERE links.doc = docs.doc) AS n_links
FROM docs"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two distinct segmentations per document for two-view training, and report whether each round-trips."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL)).withColumn(
        "n_pieces", F.size("ids").cast("long")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word passages that occur in an earlier document, and hash the remainder."""
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents),
passages AS (
    SELECT doc, doc_id, position, list[position] AS word, position + 49 <= len(list) AS is_whole,
        array_to_string(list[position:position + 49], ' ') AS passage
    FROM (SELECT *, generate_subscripts(list, 1) AS position FROM docs)),
owners AS (SELECT passage, min(doc_id) AS owner FROM passages GROUP BY passage),
judged AS (
    SELECT doc, position, word, is_whole AND doc_id IS DISTINCT FROM owner AS repeats
    FROM passages JOIN owners USING (passage)),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY position ROWS 49 PRECEDING) AS removed FROM judged)
SELECT docs.doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, docs.doc_id"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counted = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the predicted probability of each defect."""
    scored = with_quality_predictions(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return scored.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        *[f"p_{defect}" for defect in DEFECT_THRESHOLDS],
    )


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
