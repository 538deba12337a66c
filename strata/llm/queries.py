"""Per-document reports that run each operator with production settings on a directory's full ``documents`` table.

Large outputs, such as token ids and retained bytes, are reported as digests. Where a result can be expressed
in SQL, the equivalent DuckDB query follows the function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    fertility,
    packing,
    passage_dedup,
    ppm,
    quality_classifier,
    secret_scan,
    sentence_pieces,
    simhash,
    suffix_dedup,
    unigram,
)
from strata.llm.corpus import TEXT_KEY, held_out, read_table
from strata.llm.vocabularies import resolve_tokenizer_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_ID = 2
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").where(~held_out(QUALITY_FOLDS))
    )
    predicted = (F.col("score") >= quality_classifier.DEFAULT_THRESHOLD).cast("int")
    return quality_classifier.score(docs, model).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate passages of at least 50 words and their earlier source documents."""
    return passage_dedup.find_duplicate_passages(
        read_table(spark, data_dir, "documents")
    ).drop("version", "copied")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids, their byte spans and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("starts", "ends").alias("spans_xxh64"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(whole,
           '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
           lambda found: length(found) >= 12)) AS n_assign,
       len(list_filter(regexp_extract_all(whole, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 18)) AS n_access,
       len(list_filter(regexp_extract_all(whole, '[0-9a-f]+'), lambda found: length(found) >= 16)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.where(~held_out(LANGUAGE_MODEL_FOLDS))
    unigram_model = unigram.train(train_docs)
    unigram_scores = unigram.score(docs, unigram_model).withColumnRenamed(
        "score", "base_score"
    )
    return unigram_scores.join(
        ppm.score(docs, ppm.train(train_docs)).dropDuplicates(TEXT_KEY), TEXT_KEY
    ).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


UNIGRAM_SCORES_SQL = r"""
WITH bits AS (
    SELECT *, flatten([[(ord(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), checked AS (
    SELECT *, xor(4294967295, list_reduce(bits, lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295))
        AS crc32
    FROM bits
), tokens AS (
    SELECT doc_id, crc32 % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM checked
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings that occur in an earlier document."""
    return suffix_dedup.find_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fertility metrics, and results for the base rules and per-language bounds."""
    docs = read_table(spark, data_dir, "documents")
    flagged = fertility.flag_outliers(
        fertility.measure(
            docs,
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
            resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        )
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(*dict.fromkeys([*leading_columns, *flagged.columns]))


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS covered
    FROM (FROM windows WHERE len(words) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(5) AS r(back)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenise_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), SEQUENCE_TOKENS, EOS_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
