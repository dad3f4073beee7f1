"""Corpus-wide reports. Each applies one operator and summarizes the result for every row.

Texts, spans and ids are reported as SHA-256 digests, so two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.byte_dedup import remove_repeated_bytes
from halfstar.llm.chat import ChatTemplate, format_chats
from halfstar.llm.corpus import rank_file, read_table
from halfstar.llm.decontamination import find_leaks
from halfstar.llm.embedding_dedup import find_near_duplicate_vectors
from halfstar.llm.frames import WORD_PATTERN, utf8
from halfstar.llm.jaccard import near_duplicate_groups
from halfstar.llm.phrase_dedup import remove_repeated_phrases
from halfstar.llm.quality import QualityModel, is_held_out
from halfstar.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets

MIN_QUALITY = 0.7


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and the spans of the full matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        start = (secret.start - secret.lead).alias("start")
        rank = F.array_position(F.lit(list(KINDS)), secret.kind)
        return F.struct(start, rank, secret.end.alias("end"), secret.kind.alias("kind"))

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        spans = F.transform(matches, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS))).alias("base_sha256"),
        format_spans(filter_by_kind(*KINDS)).alias("spans"),
    )


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return QualityModel.fit(read_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag."""
    scored = quality_model(spark, sf_dir).score(read_table(spark, sf_dir, "documents"))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing repeated 400-byte substrings."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.length(utf8()).cast("long").alias("n_bytes"),
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def repeated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing repeated 35-word passages."""
    cleaned = remove_repeated_phrases(read_table(spark, sf_dir, "documents"))
    return cleaned.withColumn(
        "words", F.regexp_extract_all("kept", F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        (F.size("words") + _total_length("removed")).alias("n_words"),
        _total_length("removed").alias("n_removed"),
        _sha256(F.concat_ws(" ", "words")).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    grouped = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's link count, group and representative flag (cosine similarity >= 0.98)."""
    grouped = find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked items and whether values were changed.

    A passage that matches one benchmark item verbatim is not flagged as changed just because it
    also resembles other items.
    """
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    verbatim = F.filter("leaks", lambda leak: leak.changed == 0)
    annotated = find_leaks(docs, benchmark).withColumn("verbatim", verbatim)
    within_verbatim = (
        "exists(verbatim, copy -> copy.start <= leak.start AND leak.end <= copy.end)"
    )
    return annotated.select(
        "doc_id",
        "contaminated",
        F.array_distinct("leaks.item_id").alias("item_ids"),
        F.expr(f"exists(leaks, leak -> NOT {within_verbatim})").alias(
            "reparameterised"
        ),
        F.array_distinct("verbatim.item_id").alias("verbatim_item_ids"),
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec.load(spark, rank_file(tokenizer_dir))
    return codec.round_trip(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        _sha256(F.col("packed_ids")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def chat_read_back(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and report the turns and the text used in the loss.

    A digest cannot be combined from partial digests, so unlike `format_chats` this aggregates each
    conversation into a single row.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    parsed = format_chats(turns, template).withColumn(
        "turns", template.parsed(F.col("formatted"))
    )
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss)["text"], ""
    )
    part = F.struct(
        F.isnull("part"),
        "part",
        F.array_join(F.transform("turns", serialize_turn), "").alias("turns"),
        template.unescaped(loss_text).alias("trained"),
    )
    conversations = parsed.groupBy("conv_id", "in_order", "complete").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        _sha256(F.array_join("parts.turns", "")).alias("turns_sha256"),
        F.length(F.array_join("parts.trained", "")).cast("long").alias("loss_chars"),
        _sha256(F.array_join("parts.trained", "")).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
        "complete",
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
