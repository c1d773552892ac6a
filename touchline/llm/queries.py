"""The corpus operators applied to the tables of a data folder.

Each function takes a Spark session and a folder with ``documents``, ``labels``,
``embeddings`` and ``pages`` as Parquet tables, and covers the whole table.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import chunk_recipes, html_text, kd_search, languages, packing, personal_data, pieces, simhash, toxicity, warc
from touchline.session import run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str) -> Column:
    """One row in five, by a checksum of the key, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for all texts equal to its own."""
    return chunk_recipes.find_copies(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, data_dir, "embeddings").where(kd_search.usable("embedding"))
    vectors = vectors.select("vec_id", kd_search.quantized("embedding").alias("vector"))
    return kd_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by format and by context."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    both = F.concat_ws(",", *[F.when(F.col(c) != "", F.col(c)) for c in ("base", "found")])
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), both.alias("spans"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        columns = [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())]
        columns += [batch.column(c) for c in ("doc_tokens", "sequence_id", "offset")]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def piece_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with the length and a checksum of their ids in their place."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return packed.mapInArrow(_checksums, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens."""
    return piece_checksums(packing.pack(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER)))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_text.extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
        texts = [hashlib.sha256(t).hexdigest() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(sums), pa.array(texts)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = tokenizer_file(PIECE_TOKENIZER)
    decoded = pieces.decode_pieces(pieces.encode_pieces(table(spark, data_dir, "documents"), model), model)
    return decoded.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labels outside the held-out fifth."""
    labels = labels.select(F.col("doc_id").cast("long").alias("key"), "toxic")
    sample = toxicity.labelled_sample(docs, labels, ~held_out("key"), "doc_id", "text", toxicity.SAMPLE_PER_CLASS)
    return toxicity.learn_toxicity(sample)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    found = languages.identify_languages(table(spark, data_dir, "documents"), ~held_out("doc_id"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as it is read back from WARC files, found through their index."""
    pages, folder = table(spark, data_dir, "pages"), run_folder(spark, "archives")
    captures = warc.write_archives(pages, folder, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    warc.write_index(captures, folder)
    found = warc.find_captures(warc.capture_keys(pages), spark, folder)
    records = warc.read_records(found, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
