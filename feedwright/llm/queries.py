"""Queries that run each corpus operator on a full table with production settings and return a compact report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import (
    chat,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    toxicity,
    warc,
)
from feedwright.scratch import new_folder

BASE_PII_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out from model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def pii_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count per base PII kind, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return pii.detect_pii(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations in `turns`, parse them back, and hash the parsed turns and the text in the loss spans."""
    formatted = F.col("formatted")
    parsed_conversations = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_conversation(formatted).alias("turns"),
        F.array_join(chat.loss_texts(formatted, F.col("loss_spans")), "").alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assess each document's quality against language references fitted on the full corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    return quality.assess_quality(docs, quality.fit_references(docs))


def round_trip_warc(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read the metadata back."""
    archive_dir = new_folder(spark, "warc")
    warc.write_warc(read_table(spark, corpus_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    train_labels = read_table(spark, corpus_dir, "labels").where(~held_out())
    return toxicity.fit_toxicity_model(
        read_table(spark, corpus_dir, "documents"), train_labels
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    scores = toxicity.score_toxicity(
        read_table(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "spans"
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of every 50th vector."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id % 50 = 0")
    return neighbours.search(
        index, queries, 5, neighbours.calibrate(index, queries, 5).visits
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find near-duplicate documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.jaccard_join(
        read_table(spark, corpus_dir, "documents"), width=3, threshold=0.9
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan a data mix the same size as the corpus, sampling each document at most three times."""
    return mixing.plan_mix(read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS)


def pack_and_list_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the vocabulary in `$TOKENIZER_DIR`, and list each piece with its `ids` and their checksum."""
    sequences = packing.pack_documents(
        docs,
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
        END_OF_DOCUMENT,
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2048-token sequences."""
    return pack_and_list_pieces(read_table(spark, corpus_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language using a model trained without the held-out documents."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
