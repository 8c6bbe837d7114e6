"""Queries that run each operator on a corpus directory and return one summary row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.llm import (
    chat,
    decontamination,
    divergence,
    language,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
)
from lakecourier.llm.expressions import in_fold, total
from lakecourier.llm.tables import load, save
from lakecourier.operators import skew
from lakecourier.runtime import scratch


def cycling_weight() -> Column:
    """Assign weights 1, 2, 3, 1, 2, 3, ... to sources in name order."""
    return F.col("source_rank") % 3 + 1


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's rule-based PII matches and list all spans, including discovered."""
    docs_with_pii = pii.detect_pii(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    spans = F.col("personal_data")
    seeds = F.filter(spans, lambda span: span["is_seed"])

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long")

    return docs_with_pii.select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(seeds)).cast("long").alias("n_discovered"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    mixed_docs = mixing.mix_sources(
        load(spark, data_dir, "documents"), cycling_weight()
    )
    return mixed_docs.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken"
    )


def languages(
    spark: SparkSession, data_dir: str, max_languages: int = language.MAX_LANGUAGES
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 3, 1)
    )
    model = language.train(docs.filter("NOT held_out"), max_languages=max_languages)
    return language.with_language(docs, model).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.spans").cast("long").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules for its language."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    signal_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        *(f"signals.{name}" for name in signal_fields),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating 50-byte substrings removes, keeping each first occurrence."""
    return repeats.remove_duplicate_substrings(
        load(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    item_ids = F.col("contamination.item_ids")
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group (Hamming distance <= 3)."""
    groups = simhash.group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from lexicon training."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    lexicon = toxicity.learn_lexicon(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.with_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the SentencePiece vocabulary in `TOKENIZER_DIR`."""
    vocabulary = token_counts.Vocabulary.from_sentencepiece()
    docs_with_counts = token_counts.with_token_counts(
        load(spark, data_dir, "documents"), vocabulary
    )
    return docs_with_counts.select("doc_id", "tokens.n_pretokens", "tokens.n_tokens")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token IDs, then read them back and return offsets and checksums."""
    location = scratch.new_scratch_location(spark, "tokens")
    token_files.write_tokens(load(spark, data_dir, "documents"), location)
    stored_docs = token_files.read_documents(spark, location, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 16-part code, its quantization error and its label's total error."""
    compressed, codebooks = vector_codes.compress_vectors(
        load(spark, data_dir, "embeddings")
    )
    codes = save(compressed.select("vec_id", "label", "compressed.*"))
    label_errors = save(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    return skew.lookup_join(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure divergence between sources per language, with ten distinctive terms for each."""
    return divergence.audit_sources(load(spark, data_dir, "documents"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format an event log as conversations and compute digests of the output to verify no data loss.

    Unlike formatting, hashing needs a whole conversation in one row. Single-part conversations are
    hashed in the partition where they were formatted, so only multi-part ones shuffle their text.
    """
    multipart_ids = (
        events.filter(~chat.turn_part_number().eqNullSafe(0))
        .select("conv_id")
        .distinct()
    )
    # Join on both conversation and part to avoid reshuffling the formatted parts.
    first_parts = multipart_ids.selectExpr(
        "conv_id", "explode(array(0L)) AS part", "true AS goes_on"
    )
    formatted = F.col("formatted")
    turns = chat.parse_turns(formatted)
    turn_texts = F.transform(
        turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    parsed_parts = (
        chat.format_event_log(events)
        .join(first_parts, ["conv_id", "part"], "left")
        .select(
            "conv_id",
            "part",
            F.expr(
                "part <=> 0 AND conv_id IS NOT NULL AND goes_on IS NULL AS is_whole"
            ),
            F.size(turns).alias("n_turns"),
            F.array_join(turn_texts, "").alias("plain"),
            chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
            F.length(formatted).alias("n_chars"),
        )
    )
    part_summary = F.struct(
        *(F.col("part").isNull(), "part", "is_whole", "n_turns", "n_chars"),
        F.length("loss").alias("loss_chars"),
        *(
            F.expr(f"if(is_whole, sha2({t}, 256), {t})").alias(t)
            for t in ("plain", "loss")
        ),
    )

    def compute_digest(field_name: str) -> Column:
        concatenated = F.array_join(f"parts.{field_name}", "")
        return F.when(F.expr("parts[0].is_whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return (
        parsed_parts.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(part_summary)).alias("parts"))
        .select(
            "conv_id",
            total(F.col("parts.n_turns")).alias("n_turns"),
            compute_digest("plain").alias("turns_sha256"),
            total(F.col("parts.loss_chars")).alias("loss_chars"),
            compute_digest("loss").alias("loss_sha256"),
            total(F.col("parts.n_chars")).alias("formatted_chars"),
        )
    )
