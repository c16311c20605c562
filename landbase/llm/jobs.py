"""Jobs that run the corpus operators on a data directory with production settings.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``pages`` has ``page_id``, ``url`` and
``html``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each job returns a flat schema,
with checksums in place of token ids and transformed texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, sha2

from landbase.functions.columns import named
from landbase.llm.arrays import from_arrow_lists
from landbase.llm.chat_format import ChatTemplate, format_branches
from landbase.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from landbase.llm.jaccard_join import find_similar_groups
from landbase.llm.licence_scan import find_licences
from landbase.llm.markov import RandomnessModel, generate_labelled_samples
from landbase.llm.mixing import Mixture, MixtureConfig
from landbase.llm.packing import pack_documents, explode_pieces
from landbase.llm.partenum import SimilarityConfig
from landbase.llm.periodic_runs import find_periodic_runs
from landbase.llm.quality import evaluate_quality
from landbase.llm.reply_trees import (
    select_best_branches,
    build_chain_links,
    turns_to_messages,
)
from landbase.llm.search import search
from landbase.llm.search_index import SearchIndex
from landbase.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    SecretScanner,
    find_secrets,
)
from landbase.llm.site_templates import remove_templates
from landbase.llm.token_files import write_token_files
from landbase.llm.vocabulary import Vocabulary
from landbase.sources.folders import join_path, resolve_output_folder
from landbase.sources.layers import read_table

FERTILITY_VOCABULARY = Vocabulary("piece_bpe_32k.model")
PACKING_VOCABULARY = Vocabulary("word_bpe_49k.json")
PACKING_END_ID = 2
EXPORT_VOCABULARY = Vocabulary("byte_bpe_50k.json")
EXPORT_END_ID = 0
TRAINING_RECIPE = MixtureConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
LINE_INFILLING = InfillingConfig(unit="line", rate_percent=100, spm_percent=50, seed=7)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template."""
    return remove_templates(read_table(spark, data_dir, "pages"))


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, counted by kind and listed as ``kind:start:end`` spans.

    ``base_sha256`` hashes the span list excluding model detections, so it is stable when the model is
    retrained. The span of an assignment starts at the variable name. The report never contains secret values.
    """
    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner(
        RandomnessModel.fit(generate_labelled_samples(docs)), whole_matches=True
    )
    secrets_df = find_secrets(docs.select("doc_id", "text"), scanner)

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_secrets(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"

    pattern_spans = format_spans(f"filter(secrets, s -> s.kind != '{RANDOM_KIND}')")
    count_exprs = {
        f"n_{pattern.kind}": count_secrets(pattern.kind) for pattern in SECRET_PATTERNS
    }
    span_cols = named(
        base_sha256=f"sha2({pattern_spans}, 256)", spans=format_spans("secrets")
    )
    return secrets_df.select(
        "doc_id",
        *named(**count_exprs),
        *span_cols,
        *named(n_random=count_secrets(RANDOM_KIND)),
    )


def build_packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 4,096-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(pack_documents(docs, PACKING_VOCABULARY, PACKING_END_ID))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% Jaccard threshold on four-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, min_percent=85),
    )


def build_licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence of each document's longest licence passage, and list all passages as ``licence:start:end``."""
    licences_df = find_licences(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    longest_passage = "array_min(transform(licences, l -> struct(l.start - l.end, l.start, l AS passage))).passage"
    spans = "array_join(transform(licences, l -> concat_ws(':', l.licence, l.start, l.end)), ',')"
    report_df = licences_df.select(
        "doc_id",
        *named(main=longest_passage, n_passages="bigint(size(licences))", spans=spans),
    )
    return report_df.select(
        "doc_id", "main.licence", "main.category", "main.dice", "n_passages", "spans"
    )


def export_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids to ``token_files``, and return each document's offset and checksum."""
    output_path = join_path(
        resolve_output_folder(spark, output_dir, "token_export"), "token_files"
    )
    token_files = write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        EXPORT_VOCABULARY,
        EXPORT_END_ID,
    )

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = from_arrow_lists(batch["token_ids"])
            crcs = [
                zlib.crc32(token_ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets.tolist())
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(crcs, pa.int64())
            )

    return token_files.documents().mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sampled_df = Mixture.of(docs, TRAINING_RECIPE, keep_text=False).taken()
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and tokeniser fertility, and whether it passes the quality filters."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), FERTILITY_VOCABULARY, keep_text=False
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fertility_cols = (
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *fertility_cols
    )


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 50,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the corpus in ``search_index``, and query it with the full text of a sample of its documents.

    The queries are the documents whose id is a multiple of ``query_every``. Self-matches are not excluded.
    """
    docs = read_table(spark, data_dir, "documents")
    index = SearchIndex.build(
        docs,
        join_path(
            resolve_output_folder(spark, output_dir, "similar_documents"),
            "search_index",
        ),
    )
    return search(
        index,
        docs.where(f"doc_id % {query_every} = 0").select(
            *named(query_id="doc_id"), "text"
        ),
        k,
    )


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's infilling split points, with checksums of the output and of the restored text."""
    fim_df = fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        LINE_INFILLING,
    )
    checksum_cols = named(
        output_sha256="sha2(output, 256)",
        restored_sha256=sha2(restore_text(LINE_INFILLING), 256),
    )
    return fim_df.select(
        "doc_id",
        *named(n="n_units"),
        "form",
        "prefix_chars",
        "middle_chars",
        *checksum_cols,
    )


def build_repetition_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count and most repeated run, with checksums of all runs and the collapsed text.

    Ties are broken by earliest start, then by shortest period.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    most_repeated_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
    serialized_runs = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    runs_df = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", expr(most_repeated_run)
    )
    return runs_df.select(
        "doc_id",
        *named(n_runs="bigint(size(runs))"),
        "strongest.*",
        *named(
            exponent_milli="1000 * strongest.length div strongest.period",
            runs_sha256=f"sha2({serialized_runs}, 256)",
            collapsed_sha256=r"sha2(trim(regexp_replace(collapsed, r'\s{2,}|[\t-\r]', ' ')), 256)",
        ),
    )


def build_chat_report(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back, and return checksums of its turns and of the text selected by the loss mask."""
    messages_df = turns_to_messages(conversations)
    formatted_df = format_branches(
        messages_df, select_best_branches(build_chain_links(messages_df)), template
    )
    parsed_df = formatted_df.withColumns(
        {"turns": template.turns(), "trained": array_join(template.masked_texts(), "")}
    )
    return parsed_df.select(
        *named(
            conv_id="tree_id",
            n_turns="bigint(size(turns))",
            turns_sha256=r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)",
            loss_chars="bigint(length(trained))",
            loss_sha256="sha2(trained, 256)",
            formatted_chars="bigint(length(formatted))",
        )
    )
