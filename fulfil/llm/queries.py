"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfil.llm import language_model, sentence_pieces
from fulfil.llm.decontamination import contamination_report
from fulfil.llm.embedding_duplicates import embedding_components
from fulfil.llm.html_text import extract_main_text
from fulfil.llm.license_scan import license_report
from fulfil.llm.near_duplicates import near_duplicate_classes
from fulfil.llm.quality import classify_quality
from fulfil.llm.support.tables import read_input_table, tokenizer_file
from fulfil.llm.token_files import read_token_files, write_token_files
from fulfil.sources.storage import resolve_output_folder, scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_input_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_input_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and its ``kept`` flag."""
    return classify_quality(
        read_input_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the canonical document of each cluster."""
    return near_duplicate_classes(read_input_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or granted in each document and their most restrictive terms."""
    return license_report(read_input_table(spark, data_dir, "documents"))


EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.93
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    return embedding_components(read_input_table(spark, data_dir, "embeddings"))


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under an n-gram model trained on 90% of the corpus."""
    docs = read_input_table(spark, data_dir, "documents")
    model_dir = resolve_output_folder(spark, output_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("held_out")
    with scratch_folder(spark, "training-ids") as ids_dir:
        language_model.train(docs.filter(~is_held_out), model_dir, training_ids=ids_dir)
        held_out_docs = docs.filter(is_held_out | is_held_out.isNull())
        scores = language_model.score(held_out_docs, model_dir, training_ids=ids_dir)
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_input_table(spark, data_dir, "pages"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return sentence_pieces.round_trip(
        read_input_table(spark, data_dir, "documents"), model
    ).drop("ids")


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back their locations and checksums."""
    docs = read_input_table(spark, data_dir, "documents")
    target_dir = resolve_output_folder(spark, output_dir)
    write_token_files(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), target_dir, end_id=0
    )
    return read_token_files(target_dir, with_ids=False)
