"""Encode documents to token ids and decode them back. Neither operation requires a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.ragged import split_batches_by_size
from tickloom.llm.text import null_to_empty
from tickloom.llm.tokenizer import Tokenizer


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, plus round-trip ``decoded`` if ``decode``.

    Null or empty text produces no ids and decodes to an empty string. Long texts and long words are
    encoded in linear time, without truncation. A special token's string in the text is encoded as
    that token. Duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content"):
            ids = tokenizer.encode(batch["content"])
            decoded = {"decoded": tokenizer.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    texts = docs.select(
        col("doc_id").cast("long"), null_to_empty().cast("binary").alias("content")
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return texts.mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null arrays decode to an empty string, null and unknown token ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. Long arrays are not truncated. Duplicate rows and null document ids are
    preserved. Other columns are ignored, and empty input produces empty output.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": tokenizer.decode(batch["ids"])}
            )

    token_ids = encoded.select(col("doc_id").cast("long"), "ids")
    return token_ids.mapInArrow(decode_batches, "doc_id long, text string")
