"""SentencePiece encoding and decoding of whole texts, however long.

In vocabularies where the word mark stands only at the start of a piece, no piece
crosses the start of a word.  A text therefore encodes to the pieces of its words one
after the other, exactly as the model encodes it whole.  That gives two things:

* each distinct word is merged once per task and then looked up;
* a giant text splits at word starts into chunks that are encoded on different
  executors and put together in order.

Models whose pieces do cross words are applied to whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge.llm.staging import staged
from tableforge.llm.text_arrays import text_blocks
from tableforge.sources.retail import read_table

MODEL_FILE = "piece_bpe_32k.model"
GIANT_CHARS = 1 << 20
MARK = "▁"
REMEMBERED_WORDS = 100_000

# a single space between other characters starts a word; in longer runs the spaces may form pieces
_WORD_START = re.compile(r"(?<=[^ ]) (?=[^ ])")


class Codec:
    """Encoder and decoder of one model, built from the bytes of its file."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(size)]
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self._bytes = [b"" if self._model.is_control(i) else bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                       else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)]
        self._words: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, equal to the model's own."""
        if not self.by_word:
            return self._model.encode(texts, num_threads=1)
        split = [(_WORD_START.split(text) if "  " in text or text[:1] == " " or text[-1:] == " " else text.split(" "))
                 if text else [] for text in texts]
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        new = list({word for words in split for word in words if word not in self._words})
        self._words.update(zip(new, self._model.encode(new, num_threads=1)))
        return [list(chain.from_iterable(map(self._words.__getitem__, words))) for words in split]

    def decode(self, tokens: list[int]) -> str:
        """The text of token ids, without the space that encoding puts in front."""
        data = b"".join(map(self._bytes.__getitem__, tokens))
        return data.removeprefix(b" ").decode("utf-8", "replace")


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default that of the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _encode_batches(shared, check: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            column = batch.column("text")
            for first, end, *_ in text_blocks(column):
                texts = column.slice(first, end - first).to_pylist()
                ids = codec.encode([text or "" for text in texts])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat),
                                                 mask=pa.array([text is None for text in texts]))
                part = batch.slice(first, end - first).append_column("token_ids", lists)
                if check:
                    same = [None if text is None else codec.decode(own) == text for text, own in zip(texts, ids)]
                    part = part.append_column("exact", pa.array(same, pa.bool_()))
                yield part
    return encode


def _chunks(size: int):
    """Cut texts at word starts into chunks of ``size`` characters and the rest of the word."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("_row").to_pylist(), batch.column("text")):
                text, start, part = text.as_py(), 0, 0
                while start < len(text):
                    found = _WORD_START.search(text, start + size)
                    end = found.start() if found else len(text)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key]), pa.array([part], pa.int32()), pa.array([text[start:end]])], names=["_row", "part", "text"])
                    start, part = end + 1, part + 1
    return cut


def encode(docs: DataFrame, model: bytes, giant: int = GIANT_CHARS, check: bool = False) -> DataFrame:
    """``docs`` (any columns, with text) plus token_ids, and with ``check`` also exact: whether they decode to the text.

    A null text has null ids and an empty one none.  The word mark itself, U+2581, decodes to a space, as the
    model defines.  Texts over ``giant`` characters are encoded in chunks, by different tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("token_ids", "exact")
    ids = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    schema = T.StructType([*docs.schema.fields, ids, *([T.StructField("exact", T.BooleanType())] if check else [])])
    long = F.coalesce(F.length("text") > giant, F.lit(False))
    short = docs.where(~long).mapInArrow(_encode_batches(shared, check), schema)
    if not Codec(model).by_word or docs.where(long).isEmpty():
        return short if Codec(model).by_word else docs.mapInArrow(_encode_batches(shared, check), schema)
    giants = staged(docs.where(long).withColumn("_row", F.monotonically_increasing_id()), "giant-texts")
    parts = giants.select("_row", "text").mapInArrow(_chunks(giant), "_row bigint, part int, text string").repartition("_row", "part")
    coded = parts.mapInArrow(_encode_batches(shared, check), T.StructType([
        *parts.schema.fields, *schema.fields[len(docs.columns):]]))
    whole = [F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "token_ids"))), lambda x: x["token_ids"])).alias("token_ids")]
    if check:
        whole.append(F.every("exact").alias("exact"))
    return short.union(giants.join(coded.groupBy("_row").agg(*whole), "_row").select(*schema.names))


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (any columns, with token_ids) plus decoded, the text of the ids; null for null."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for lists in batches:
            yield pa.array([codec.decode(own.values.to_numpy().tolist()) if own.is_valid else None for own in lists], pa.string())
    # the iterator form builds the codec once per task
    texts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return tokens.withColumn("decoded", F.arrow_udf(texts, "string")("token_ids"))


def tokenized_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, token_ids, exact) of the whole ``documents`` table."""
    coded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), read_model(model_file), check=True)
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "exact")
